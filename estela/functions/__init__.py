"""Column expressions shared by the operators (all JVM-side built-ins)."""

from estela.functions.scalar import (
    epoch_day,
    first_of_month,
    hash_bucket_label,
    hour_boundaries_between,
    md5_prefix_uint,
    present_text,
    round2_half_even,
    type_zero,
    zero_filled,
)

__all__ = [
    "epoch_day",
    "first_of_month",
    "hash_bucket_label",
    "hour_boundaries_between",
    "md5_prefix_uint",
    "present_text",
    "round2_half_even",
    "type_zero",
    "zero_filled",
]
