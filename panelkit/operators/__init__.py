"""DataFrame-to-DataFrame building blocks of the panel analyses."""

from panelkit.operators.aggregate import (
    group_mean_sd,
    missing_cell_percent,
    missing_percent,
    share_percent,
    with_band,
    with_position,
)
from panelkit.operators.distribution import (
    approx_quantiles,
    box_outliers,
    box_quartiles,
    box_summary,
    exact_quantiles,
    histogram,
)
from panelkit.operators.joins import (
    categories,
    complete_categories,
    focal_value,
    join_dimension,
    join_indicators,
    join_summary,
)
from panelkit.operators.reshape import (
    drop_empty_rows,
    fill_periods,
    focal_group,
    rename_column,
    select_range,
    unpivot_periods,
    with_observed,
)
from panelkit.operators.window import fill_down_up_long, lag_abs_change

__all__ = [
    "approx_quantiles",
    "box_outliers",
    "box_quartiles",
    "box_summary",
    "categories",
    "complete_categories",
    "drop_empty_rows",
    "exact_quantiles",
    "fill_down_up_long",
    "fill_periods",
    "focal_group",
    "focal_value",
    "group_mean_sd",
    "histogram",
    "join_dimension",
    "join_indicators",
    "join_summary",
    "lag_abs_change",
    "missing_cell_percent",
    "missing_percent",
    "rename_column",
    "select_range",
    "share_percent",
    "unpivot_periods",
    "with_band",
    "with_observed",
    "with_position",
]
