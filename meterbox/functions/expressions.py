"""Scalar functions as Column expressions.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key, as the common
# surrogate-key macro of SQL warehouses writes it.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Vendor codes with a known name; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, data_type: str) -> Column:
    """Cast that fails the job on bad input (the session runs in ANSI mode)."""
    return _col(c).cast(data_type)


def safe_cast(c: str | Column, data_type: str, strict: bool = True) -> Column:
    """Cast that may yield NULL on bad input instead of failing.

    ``strict=True`` keeps an ordinary cast, which is what the warehouse models
    use by default; ``strict=False`` turns conversion failures into NULL.
    """
    return _col(c).cast(data_type) if strict else _col(c).try_cast(data_type)


def surrogate_key(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def _identity_part(value: Column) -> Column:
    """A value as text: NULL is empty and negative zero equals zero."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(text == "-0.0", "0.0").otherwise(text)


def _fingerprint_text(columns, separator: str) -> Column:
    parts = [_identity_part(_col(c)) for c in columns]
    return F.concat_ws(separator, *parts)


def row_fingerprint(*columns: str | Column, separator: str = "") -> Column:
    """Hex MD5 identity of a row: parts as text, NULL as empty, joined by ``separator``.

    With the default empty separator, values such as zones (1, 23) and (12, 3)
    produce the same identity, which is the behaviour the landing loads keep.
    """
    return F.md5(_fingerprint_text(columns, separator))


def row_fingerprint_bytes(*columns: str | Column, separator: str = "") -> Column:
    """The 16-byte binary MD5 digest of the same identity text."""
    return F.unhex(F.md5(_fingerprint_text(columns, separator)))


def default_if_null(c: str | Column, value) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(_col(c), F.lit(value))


def vendor_name(c: str | Column) -> Column:
    """Name of a vendor code; codes without a name give NULL."""
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(_col(c) == code, F.lit(name)) if expr is None
                else expr.when(_col(c) == code, F.lit(name)))
    return expr


def _epoch_seconds(ts: Column) -> Column:
    # Zone-free seconds since 1970 for a TIMESTAMP_NTZ value.
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when end is earlier.

    Both values are truncated to the minute first, so 10:00:59 to 10:01:00 is
    one minute. NULL if either side is NULL.
    """
    start_min = F.floor(_epoch_seconds(_col(start)) / 60)
    end_min = F.floor(_epoch_seconds(_col(end)) / 60)
    return (end_min - start_min).cast("bigint")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def period_label(d: str | Column, fmt: str = "yyyy-MM") -> Column:
    """Format a date as a period label such as ``2019-01`` or ``2019_01``."""
    return F.date_format(_col(d), fmt)


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero at ``digits`` places, through an exact decimal."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast("double")
