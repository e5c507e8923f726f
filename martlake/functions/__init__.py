"""Column expressions shared by the operators."""

from martlake.functions.bands import discount_band, revenue_band
from martlake.functions.calendar import calendar_parts, month_label
from martlake.functions.numeric import HALF_EVEN, HALF_UP, money, money_sum, rounded_ratio

__all__ = [
    "HALF_EVEN",
    "HALF_UP",
    "calendar_parts",
    "discount_band",
    "money",
    "money_sum",
    "month_label",
    "revenue_band",
    "rounded_ratio",
]
