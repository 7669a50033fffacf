"""The cleaned panel and its long and gap-filled forms, shared by every analysis.

``clean_panel`` keeps the decade's non-empty series of economies that have an
income group, and moves the focal economy into a group of its own. Each
cleaned row is treated as its own series from then on, so gap filling works on
the wide row (``fill_periods``) and never needs a shuffle; the long form is
produced afterwards by a generator, also without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.row import any_present
from panelkit.operators.aggregate import group_mean_sd, with_band, with_position
from panelkit.operators.joins import join_dimension
from panelkit.operators.reshape import fill_periods, focal_group, unpivot_periods, with_observed
from panelkit.vocabulary import DECADE, FOCAL_CODE, FOCAL_LABEL, GROUP_ORDER, year_columns

SERIES_IDS = ["country_code", "income_group", "indicator_code"]

# Series whose cells one task sorts by indicator while it writes them, in about a hundred MB of memory.
TASK_SERIES = 50_000


def clean_panel(facts: DataFrame, economies: DataFrame, first: int = DECADE[0],
                last: int = DECADE[1], focal: str = FOCAL_CODE,
                focal_label: str = FOCAL_LABEL, present: tuple[int, int] | None = None) -> DataFrame:
    """Cleaned wide panel: ``country_code, income_group, indicator_code, x<first>..x<last>``.

    Inputs are tidied tables (``sources.load_facts`` / ``load_economies``). Exact
    repeated facts rows count once; rows without any value in the period (or in the
    years ``present``, if given), rows
    of economies missing from the classification and economies without a group
    are dropped. Rows sharing a (country, indicator) pair with other values all
    stay, each as its own series.

    The one shuffle of the facts rows is the exact de-duplication; the economy
    side is joined by whichever strategy its measured size allows.
    """
    period = year_columns(first, last)
    kept = facts.filter(any_present(year_columns(*present) if present else period)).dropDuplicates()
    groups = economies.filter(F.col("income_group").isNotNull()).select("country_code", "income_group")
    joined = join_dimension(kept.select("country_code", "indicator_code", *period), groups, "country_code")
    return joined.select(
        "country_code",
        focal_group("country_code", "income_group", focal, focal_label).alias("income_group"),
        "indicator_code",
        *period,
    )


def by_indicator(panel: DataFrame, count: int) -> DataFrame:
    """``panel``, of at most about ``count`` series, shuffled so that indicators lie together, to be written by indicator.

    Tasks get about as many series each, at most about ``TASK_SERIES``; an indicator with more is split.
    """
    tasks = max(-(-count // TASK_SERIES), int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return panel.repartitionByRange(tasks, "indicator_code", F.xxhash64(*panel.columns))


def long_panel(panel: DataFrame, first: int = DECADE[0], last: int = DECADE[1]) -> DataFrame:
    """One row per cleaned row and year, missing cells kept:
    ``country_code, income_group, indicator_code, year, value``."""
    return unpivot_periods(panel, SERIES_IDS, year_columns(first, last))


def filled_wide(panel: DataFrame, first: int, last: int, ids: list[str] | None = None) -> DataFrame:
    """Cleaned rows restricted to ``first..last`` and gap-filled within that span.

    Cells outside the span never enter the fill. Rows with no value in the span
    are dropped.
    """
    period = year_columns(first, last)
    ids = ids or SERIES_IDS
    return fill_periods(panel.select(*ids, *period).filter(any_present(period)), period)


def filled_long(panel: DataFrame, first: int = DECADE[0], last: int = DECADE[1],
                observed: bool = False, ids: list[str] | None = None) -> DataFrame:
    """Gap-filled long panel: one row per cleaned row with a value in the span and year.

    With ``observed``, a boolean column tells which cells were present before filling.
    """
    period = year_columns(first, last)
    ids = ids or SERIES_IDS
    rows = panel.select(*ids, *period).filter(any_present(period))
    if observed:
        rows = with_observed(rows, period)
    rows = fill_periods(rows, period)
    return unpivot_periods(rows, ids, period, observed="observed" if observed else None)


def group_trend(long: DataFrame, keys: list[str] | None = None, value: str = "value",
                with_n: bool = False, order: list[str] | None = None) -> DataFrame:
    """Mean, sample sd and the mean -/+ sd band per group, with the group's display position."""
    keys = keys or ["income_group", "indicator_code", "year"]
    stats = with_band(group_mean_sd(long, keys, value, with_n=with_n))
    return with_position(stats, "income_group", order or GROUP_ORDER)
