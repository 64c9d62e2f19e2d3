"""Reusable column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(as_col(c))


def s_to_ts(c) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(as_col(c))


def ts_to_ms(c) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(as_col(c))


def utc_date_of_ms(c) -> Column:
    """The UTC calendar date of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(as_col(c) / F.lit(MS_PER_DAY)).cast("int"))


def clean_event(c) -> Column:
    """Event names arrive with stray case and padding."""
    return F.lower(F.trim(as_col(c)))


def clean_plate(c) -> Column:
    """Plates are compared trimmed and upper-cased; empty text counts as no plate."""
    p = F.upper(F.trim(as_col(c)))
    return F.when(p != "", p)


def digits_to_long(c) -> Column:
    """A text made only of ASCII digits (after trimming) read as a number, else null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def number_or_null(c, dtype: str = "double") -> Column:
    """Trimmed text read as a number; text that does not parse gives null."""
    return F.trim(as_col(c)).try_cast(dtype)


def ipv4_to_number(c) -> Column:
    """Dotted IPv4 text to its 32-bit number; null unless four decimal parts 0..255."""
    ip = as_col(c)
    parts = F.split(ip, r"\.", -1)
    ok = ip.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
    nums = [parts.getItem(i).try_cast("bigint") for i in range(4)]
    in_range = nums[0] <= 255
    for n in nums[1:]:
        in_range = in_range & (n <= 255)
    value = nums[0] * (1 << 24) + nums[1] * (1 << 16) + nums[2] * (1 << 8) + nums[3]
    return F.when(ok & in_range, value)
