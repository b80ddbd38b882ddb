"""Column expressions shared by the operators: parsing, formatting, report lines."""
