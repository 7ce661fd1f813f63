"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from fixtura.functions.dates import DATE_FORMATS, parse_mixed_date, require_date
from fixtura.functions.numbers import percent, round2, whole_number
from fixtura.functions.text import MISSING_TOKENS, NBSP, missing_to_null, repair_spaces

__all__ = [
    "DATE_FORMATS",
    "MISSING_TOKENS",
    "NBSP",
    "missing_to_null",
    "parse_mixed_date",
    "percent",
    "repair_spaces",
    "require_date",
    "round2",
    "whole_number",
]
