"""Column expressions shared by the operators."""

from fidelis.functions.parsing import parse_day_first_date, parse_decimal_comma
from fidelis.functions.rounding import div_round_half_even, round_half_even

__all__ = [
    "parse_day_first_date",
    "parse_decimal_comma",
    "div_round_half_even",
    "round_half_even",
]
