"""Column expressions used across the operators; all run inside the JVM."""

from recspark.functions.text import (
    CONTROL_TRIM_PATTERN,
    is_blank,
    is_decimal_text,
    is_integer_text,
    split_fields,
    trim_control,
)

__all__ = [
    "CONTROL_TRIM_PATTERN",
    "is_blank",
    "is_decimal_text",
    "is_integer_text",
    "split_fields",
    "trim_control",
]
