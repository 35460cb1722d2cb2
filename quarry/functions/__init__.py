"""Column expressions shared by batch and streaming jobs."""

from quarry.functions.numbers import exact_add, exact_multiply
from quarry.functions.text import (
    CONTROL_CHARS,
    codepoint_length,
    decode_utf8,
    fields_by_spaces,
    split_keep_inner,
    split_words,
    trim_control,
)

__all__ = [
    "CONTROL_CHARS",
    "codepoint_length",
    "decode_utf8",
    "exact_add",
    "exact_multiply",
    "fields_by_spaces",
    "split_keep_inner",
    "split_words",
    "trim_control",
]
