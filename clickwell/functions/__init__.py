"""Column expressions shared by the batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and works the same on batch and
streaming DataFrames.
"""

from clickwell.functions.text import (
    drop_final_cr,
    field_count,
    java_trim,
    remove_braces,
    JAVA_WHITESPACE,
)
from clickwell.functions.dates import (
    age_in_years,
    click_timestamp,
    parse_birth_date,
    resolve_as_of,
)
from clickwell.functions.visitors import (
    age_band,
    gender_code,
    stream_visitor_key,
    visitor_key,
)

__all__ = [
    "JAVA_WHITESPACE",
    "age_band",
    "age_in_years",
    "click_timestamp",
    "drop_final_cr",
    "field_count",
    "gender_code",
    "java_trim",
    "parse_birth_date",
    "remove_braces",
    "resolve_as_of",
    "stream_visitor_key",
    "visitor_key",
]
