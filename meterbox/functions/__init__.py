"""Column-returning expressions shared by the models and reports."""

from meterbox.functions.expressions import (
    day_of, default_if_null, minutes_between, month_start, period_label, round_half_up,
    row_fingerprint, row_fingerprint_bytes, safe_cast, strict_cast, surrogate_key, vendor_name,
)

__all__ = [
    "day_of", "default_if_null", "minutes_between", "month_start", "period_label",
    "round_half_up", "row_fingerprint", "row_fingerprint_bytes", "safe_cast", "strict_cast",
    "surrogate_key", "vendor_name",
]
