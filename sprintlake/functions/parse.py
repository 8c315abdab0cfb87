"""Column expressions that type the text fields of a ticket export.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. Timestamps are zone-free
(TIMESTAMP_NTZ): the reporting cutoff is a wall-clock rule, and results must
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlake.config import DEFAULTS, Settings

# Accepted text shapes: ISO date, and ISO date-time with a space or 'T'. `\z` is the very end of
# the text; `$` would also match before a final newline.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, strict: bool = False) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (space or 'T') as TIMESTAMP_NTZ; a bare date is midnight.

    Anything else, including impossible calendar values, gives NULL.
    """
    c = _col(c)
    pattern = STRICT_TIMESTAMP_PATTERN if strict else TIMESTAMP_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """'YYYY-MM-DD' as DATE, NULL for any other text or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_points(c) -> Column:
    """Story points text, trimmed of blanks, as a double; NULL unless a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_decimal_text(c) -> Column:
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def ntz(value) -> Column:
    """A zone-free timestamp literal. Built from text: a Python datetime literal is
    zone-aware and would shift with the session time zone when cast."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def sentinel_timestamp(s: Settings = DEFAULTS) -> Column:
    return ntz(s.sentinel_ts)


def sentinel_date(s: Settings = DEFAULTS) -> Column:
    return F.lit(s.sentinel_date)


def timestamp_or_sentinel(c, s: Settings = DEFAULTS) -> Column:
    return F.coalesce(parse_timestamp(c), sentinel_timestamp(s))


def date_at_time(d, hour: int, minute: int, second: int) -> Column:
    """A date joined to a wall-clock time, as TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(hour), F.lit(minute), F.lit(second)
    )


def status_bucket(status, keep=("Done", "TO DO"), other: str = "In Progress") -> Column:
    """Keep the listed statuses (exact text), map every other one to `other`; NULL stays NULL."""
    st = _col(status)
    return F.when(st.isNull(), F.lit(None).cast("string")).when(st.isin(*keep), st).otherwise(F.lit(other))


def padded(number: Column, width: int = 2) -> Column:
    """A number as text with leading zeros up to `width`; longer numbers keep all digits."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0"))


def previous_increment(pi_number, width: int = 2) -> Column:
    """'PI05' -> 'PI04': the number after the first two characters minus one, zero padded."""
    n = F.substr(_col(pi_number), F.lit(3)).try_cast("bigint") - F.lit(1)
    return F.concat(F.lit("PI"), padded(n, width))


def is_weekday(d) -> Column:
    """Monday to Friday (dayofweek: 1 = Sunday ... 7 = Saturday)."""
    return F.dayofweek(_col(d)).between(2, 6)


def week_start(d) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.date_trunc("week", _col(d)).cast("date")
