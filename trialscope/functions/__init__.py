"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from trialscope.functions.text import (
    WS_CLASS,
    all_digits,
    as_text,
    collapse_ws,
    contains_any,
    is_blank,
    round_exact_1,
    round_half_even_scaled,
    sn_as_int,
    ustrip,
)

__all__ = [
    "WS_CLASS",
    "all_digits",
    "as_text",
    "collapse_ws",
    "contains_any",
    "is_blank",
    "round_exact_1",
    "round_half_even_scaled",
    "sn_as_int",
    "ustrip",
]
