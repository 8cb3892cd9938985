"""Column-level functions: text normalisation, number parsing, rounding."""

from zonalytics.functions.numeric import round_half_even
from zonalytics.functions.text import (
    fold_text,
    fold_udf,
    normalize_category,
    normalize_header_name,
    parse_quantity,
    quantity_parsed,
    strip_ws,
    title_case,
)

__all__ = [
    "fold_text",
    "fold_udf",
    "normalize_category",
    "normalize_header_name",
    "parse_quantity",
    "quantity_parsed",
    "round_half_even",
    "strip_ws",
    "title_case",
]
