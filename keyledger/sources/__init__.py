"""Reading and writing keyed record logs and the tables they come from."""
