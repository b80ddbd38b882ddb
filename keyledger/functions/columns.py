"""Column expressions built from Spark's own functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A position is an optional sign, ASCII digits with an optional point and
# fraction (or a point and fraction), and an optional exponent.
POSITION_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NULL_TEXT = "null"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_blanks(col: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs only."""
    return F.btrim(_c(col), F.lit(" \t"))


def parse_position(col: str | Column) -> Column:
    """Position text to DOUBLE; NULL for anything that is not a finite plain number.

    NaN, infinities, overflow, decimal commas, non-ASCII digits and junk give
    NULL rather than an error, so one bad record never stops a job.
    """
    text = trim_blanks(col)
    num = text.try_cast("double")
    # The pattern admits no NaN or infinity text; overflow gives infinity, which fails the bound.
    return F.when(text.rlike(POSITION_PATTERN) & (F.abs(num) < F.lit(float("inf"))), num)


def two_decimals(x: str | Column) -> Column:
    """A DOUBLE written with exactly two decimals, rounding half up.

    The JVM formatter rounds the shortest decimal text of the number, so 0.125
    gives 0.13 and 2.675 gives 2.68; -0.001 gives -0.00. NULL stays NULL.
    """
    x = _c(x)
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def text_or_null(col: str | Column) -> Column:
    """The value as text, with NULL written as the four letters null."""
    return F.coalesce(_c(col), F.lit(NULL_TEXT))


def location_line(key: str | Column, value: str | Column) -> Column:
    """``user [K] current location [V]`` with nulls written as ``null``."""
    return F.concat(
        F.lit("user ["), text_or_null(key), F.lit("] current location ["), text_or_null(value), F.lit("]")
    )


def user_line(key: str | Column, value: str | Column) -> Column:
    """``user info. id: K, name: V`` with nulls written as ``null``."""
    return F.concat(F.lit("user info. id: "), text_or_null(key), F.lit(", name: "), text_or_null(value))


def sent_line(key: str | Column, value: str | Column, topic: str | Column) -> Column:
    """``send KeyValue(K, V) to T topic`` with nulls written as ``null``."""
    return F.concat(F.lit("send KeyValue("), text_or_null(key), F.lit(", "), text_or_null(value), F.lit(") to "),
                    _c(topic), F.lit(" topic"))


def canonical_key(col: str | Column) -> Column:
    """Key with surrounding spaces and tabs removed, then leading zeros (all zeros give '0')."""
    stripped = F.regexp_replace(trim_blanks(col), r"^0+", "")
    return F.when(_c(col).isNull(), None).when(stripped == "", F.when(trim_blanks(col) == "", "").otherwise("0")).otherwise(stripped)


def is_plain_key(col: str | Column) -> Column:
    """ASCII digits without a leading zero (a lone '0' is plain)."""
    return _c(col).rlike(r"^(0|[1-9][0-9]*)\z")


def epoch_micros(col: str | Column) -> Column:
    return F.unix_micros(_c(col))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in seconds with microsecond precision, as DOUBLE."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / F.lit(1_000_000.0)


# Calendar arithmetic in UTC, whatever the session time zone.
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_moment(text: str) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` wall time read as UTC."""
    import datetime as dt

    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)).cast("timestamp")
