"""Scalar Column helpers."""

from tabwright.functions.scalars import (
    convert_unit,
    days_between,
    extract_int,
    income_band,
    monthly_installment,
    parse_date,
    parse_date_any,
    round_percent,
    salary_can_cover,
    share_label,
    strip_whitespace_expr,
    tenure_years,
    text_of,
)
