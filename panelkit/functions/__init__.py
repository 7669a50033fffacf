"""Column-to-Column helpers: row-wise series functions, labels and formats."""
from panelkit.functions.row import (
    abs_changes,
    any_present,
    fill_down_up,
    fill_down_up_excluding,
    latest_period,
    latest_value,
    line_fit,
    line_moments,
    percent_of,
    period_from_name,
    period_of,
    row_null_count,
    spread_band,
)

__all__ = [
    "abs_changes",
    "any_present",
    "fill_down_up",
    "fill_down_up_excluding",
    "latest_period",
    "latest_value",
    "line_fit",
    "line_moments",
    "percent_of",
    "period_from_name",
    "period_of",
    "row_null_count",
    "spread_band",
]
