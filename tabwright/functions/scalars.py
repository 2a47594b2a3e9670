"""Scalar Column functions: parsing, arithmetic and formatting.

All are plain Column -> Column expressions over Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip sees it: tabs, newlines and Unicode spaces.
WHITESPACE_EDGES = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace_expr(c) -> Column:
    """Removes all surrounding white space, tabs and line breaks included (F.trim keeps tabs)."""
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def extract_int(c) -> Column:
    """The first run of digits as an int; null when there is none (e.g. the 36 of ' 36 months')."""
    return F.regexp_extract(_col(c), r"(\d+)", 1).try_cast("int")


def tenure_years(c) -> Column:
    """Employment length in whole years: '< 1 year' is 0, '10+ years' is 10, other text null."""
    col = _col(c)
    return F.when(col == "< 1 year", F.lit(0)).otherwise(extract_int(col))


def parse_date(c, fmt: str = "d MMMM yyyy") -> Column:
    """Parses text with one pattern; text that does not parse gives null instead of an error."""
    return F.try_to_date(_col(c), fmt)


def parse_date_any(c, formats: Sequence[str], strip: bool = True) -> Column:
    """The first of several patterns that parses, after trimming surrounding white space."""
    col = strip_whitespace_expr(c) if strip else _col(c)
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def days_between(end, start) -> Column:
    """Whole days from start to end."""
    return F.datediff(_col(end), _col(start))


def monthly_installment(principal, annual_rate, months) -> Column:
    """Annuity payment P*r*(1+r)^n / ((1+r)^n - 1) with r = annual_rate / 12 (a fraction).

    A zero rate gives the straight split P / n instead of 0/0.
    """
    p, rate, n = _col(principal), _col(annual_rate), _col(months).cast("double")
    r = rate / 12.0
    growth = F.pow(1.0 + r, n)
    return F.when(r == 0, F.try_divide(p, n)).otherwise(F.try_divide(p * r * growth, growth - 1.0))


def salary_can_cover(income, obligation) -> Column:
    """income >= obligation; false when either side is missing."""
    return F.coalesce(_col(income) >= _col(obligation), F.lit(False))


def convert_unit(c, factor: float) -> Column:
    """Multiplies by a unit factor, e.g. miles to kilometres with 1.61."""
    return _col(c) * F.lit(factor)


def round_percent(part, total, places: int = 2) -> Column:
    """100 * part / total, rounded half to even; null when total is 0."""
    return F.bround(F.try_divide(_col(part).cast("double") * 100.0, _col(total).cast("double")), places)


def share_label(value, pct) -> Column:
    """'value (12.34%)' from a value and a percentage."""
    return F.format_string("%s (%.2f%%)", _col(value), _col(pct))


def income_band(c) -> Column:
    """Income bands with the gaps of integer-bounded ranges: 0-50000, 50001-100000,
    100001-150000; everything else, null included, is '>150k'."""
    col = _col(c)
    return (
        F.when(col.between(0, 50000), "0-50k")
        .when(col.between(50001, 100000), "50k-100k")
        .when(col.between(100001, 150000), "100k-150k")
        .otherwise(">150k")
    )


def text_of(c) -> Column:
    """Text form of a value for lineage tables: integers print without a fraction,
    booleans as true/false, doubles as plain decimals, null stays null."""
    return _col(c).cast("string")
