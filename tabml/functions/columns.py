"""Column functions used across the jobs. All are native Spark expressions, so
they stay inside whole-stage code generation and do not depend on the session
time zone or ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, Unicode digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Full timestamp text of the logs: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_amount(c: str | Column, base: float = 5.0) -> Column:
    """Undo log-scaled money: ``base^x - 1`` rounded half to even, as a double.

    NULL stays NULL; an overflowing power gives NULL rather than infinity.
    """
    v = F.bround(F.pow(F.lit(base), col_(c)) - F.lit(1.0), 0)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def decode_amount_long(c: str | Column, base: float = 5.0) -> Column:
    """:func:`decode_amount` as a whole number (NULL when out of the long range)."""
    return decode_amount(c, base).try_cast("bigint")


def month_number(c: str | Column) -> Column:
    """Month from a dash-separated date text: the second field as an integer 1..12.

    The year is ignored. Text with no such field (NULL, slashes, junk) gives NULL.
    The field is cut with ``substring_index``, which compiles to generated code.
    """
    t = col_(c)
    second = F.substring_index(F.substring_index(t, "-", 2), "-", -1)
    return F.when(F.instr(t, "-") > 0, second).try_cast("int")


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a full ``yyyy-MM-dd HH:mm:ss`` text, NULL when malformed."""
    t = col_(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.substring(t, 1, 7))


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(a, b)


def floor_at_zero(c: Column) -> Column:
    """Raise negatives to zero and keep NULL as NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def epoch_day(c: str | Column) -> Column:
    """Days since 1970-01-01 of whole epoch seconds, as a naive calendar count."""
    return F.floor(col_(c) / F.lit(86400)).cast("int")


def calendar_features(time: str | Column) -> dict[str, Column]:
    """Day of month, hour and weekday (Monday = 0) of epoch seconds read as a
    naive timestamp; computed arithmetically, so no time zone is applied."""
    t = col_(time)
    day = F.date_from_unix_date(epoch_day(t))
    return {
        "day": F.dayofmonth(day),
        "hour": (F.pmod(t, F.lit(86400)) / F.lit(3600)).cast("int"),
        "weekday": F.weekday(day),
    }


def in_box(x: str | Column, y: str | Column, x_lo=1.0, x_hi=1.25, y_lo=2.5, y_hi=2.75) -> Column:
    """Strict containment in a rectangle: points on a bound are outside."""
    x, y = col_(x), col_(y)
    return (x > x_lo) & (x < x_hi) & (y > y_lo) & (y < y_hi)


def tokens(text: str | Column) -> Column:
    """Lower-case word tokens in text order; NULL text gives an empty list."""
    t = F.coalesce(col_(text), F.lit(""))
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)


def join_tokens(words: str | Column) -> Column:
    """A list of words as one text, with a space between them."""
    return F.array_join(col_(words), " ")


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random value of ``seed`` and the key columns.

    It depends only on the values, so it is the same whatever the partitioning
    or row order."""
    return F.xxhash64(F.lit(int(seed)), *[col_(c) for c in cols])


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0),
                       lambda acc, x: acc + x)
