"""Lenient parsing of free-text survey answers, as pure Column expressions.

All functions return JVM-side expressions, so they stay inside whole-stage
codegen and never depend on ANSI mode being switched off: bad input becomes
NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional point and fraction
# (or a point and digits), optional exponent. Surrounding blanks are trimmed
# before matching; everything else (NaN, inf, 10k, 5,000, 20 000) is missing.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A signed whole number, as accepted for integer columns of uploaded files.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_DAY_FIRST_DATE = r"^[0-9]{2}[./][0-9]{2}[./][0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """Read text as a double; NULL unless it is plain decimal syntax with a finite value."""
    t = F.trim(_col(c))
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(float("inf"))), v)


def truncate_int(c: Column | str) -> Column:
    """Truncate a double toward zero to int; NULL for NULL, NaN or values outside 32 bits."""
    d = _col(c)
    return F.when(~F.isnan(d), d.try_cast("int"))


def text_to_int(c: Column | str) -> Column:
    """Decimal text truncated toward zero: '2.5' -> 2, '28.0' -> 28, '2,5' -> NULL."""
    return decimal_text(c).try_cast("int")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that one spelling of 'missing' remains."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def day_first_date(raw: Column | str) -> Column:
    """First 10 characters, '/' read as '.', parsed strictly as dd.MM.yyyy (else NULL).

    Day and month must have two digits and form a real calendar date. The
    parts are reordered to ISO text and cast, which validates the calendar
    without a per-row date formatter.
    """
    t = F.substring(_col(raw), 1, 10)
    iso = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when(t.rlike(_DAY_FIRST_DATE), iso.try_cast("date"))


def _event_parts(raw: Column, sep: str) -> tuple[Column, list[Column]]:
    s = "\\" + sep if sep in "./" else sep
    pattern = rf"^([0-9]{{2}}){s}([0-9]{{2}}){s}([0-9]{{4}}) ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})\z"
    parts = [F.regexp_extract(raw, pattern, i).cast("int") for i in range(1, 7)]
    return raw.rlike(pattern), parts


def event_time_utc(raw: Column | str, sep: str = "/") -> Column:
    """Strict 'dd<sep>MM<sep>yyyy HH:mm:ss' read as a UTC instant; NULL if it does not fit.

    Built from the text's parts with an explicit UTC zone, so the result does not
    depend on the session time zone.
    """
    raw = _col(raw)
    ok, (d, mo, y, h, mi, s) = _event_parts(raw, sep)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(ok & (s < 60), ts)


def event_day_utc(raw: Column | str, sep: str = "/") -> Column:
    """The UTC calendar day of event_time_utc (NULL when that is NULL)."""
    raw = _col(raw)
    _, (d, mo, y, _h, _mi, _s) = _event_parts(raw, sep)
    return F.when(event_time_utc(raw, sep).isNotNull(), F.make_date(y, mo, d))


def gender_flag(c: Column | str, yes: str = "Male", no: str = "Female") -> Column:
    """True for `yes`, False for `no` (exact after trimming blanks), NULL for anything else."""
    t = F.trim(_col(c))
    return F.when(t == yes, F.lit(True)).when(t == no, F.lit(False))


def md5_bucket(key: Column | str, seed: int = 1, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, modulo `buckets`.

    Depends only on the key, never on partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")
