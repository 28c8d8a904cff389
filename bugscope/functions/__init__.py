"""Column expressions shared by the operators.

Everything here returns a pyspark Column built from built-in functions, so it
stays inside whole-stage code generation.
"""

from bugscope.functions.columns import (
    category_flag,
    category_flags,
    dataset_name,
    function_mentions,
    function_name,
    hour_key,
    is_closed,
    is_fixed,
    is_open,
    name_tokens,
    normalized_form,
    raw_function_mentions,
    summary_text,
    summary_words,
    year_key,
)

__all__ = [
    "category_flag",
    "category_flags",
    "dataset_name",
    "function_mentions",
    "function_name",
    "hour_key",
    "is_closed",
    "is_fixed",
    "is_open",
    "name_tokens",
    "normalized_form",
    "raw_function_mentions",
    "summary_text",
    "summary_words",
    "year_key",
]
