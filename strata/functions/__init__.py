"""Column-level helpers: strict parsers, text cleansing and governance masks.

All helpers return native Spark Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from strata.functions.parse import (
    parse_bool,
    parse_date,
    parse_date_strict,
    parse_double,
    parse_int,
    path_date,
    json_map,
    json_string_array,
    map_string_array,
)
from strata.functions.text import (
    capitalize_tokens,
    clean_first_name,
    clean_last_name,
    full_name_tokens,
    normalize_address,
    split_full_name,
    strip_ws,
    title_case,
    trim_spaces,
)

__all__ = [
    "parse_bool",
    "parse_date",
    "parse_date_strict",
    "parse_double",
    "parse_int",
    "path_date",
    "json_map",
    "json_string_array",
    "map_string_array",
    "capitalize_tokens",
    "clean_first_name",
    "clean_last_name",
    "full_name_tokens",
    "normalize_address",
    "split_full_name",
    "strip_ws",
    "title_case",
    "trim_spaces",
]
