"""Analyses over every indicator of the cleaned panel.

These widen the education comparison to all series: missing-value profiles,
coverage, gap-filled long panels, group trends and changes, movers, the focal
economy's standing, box plots, pairwise statistics, straight-line trends and
approximate summaries for very large groups.

Per-series work (filling, latest values, changes, line fits) is row-wise on the
wide cleaned rows; only group statistics shuffle, and those are partial
aggregates, so a hot indicator such as population costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.row import (
    any_present,
    fill_down_up_excluding,
    latest_period,
    latest_value,
    line_fit,
    line_moments,
    period_from_name,
    period_of,
    row_null_count,
)
from panelkit.operators.aggregate import group_mean_sd, missing_cell_percent, share_percent
from panelkit.operators.distribution import (
    approx_quantiles, box_outliers, box_summary, histogram, sketch_quantiles, stored_values)
from panelkit.operators.joins import categories, join_summary
from panelkit.operators.window import lag_abs_change
from panelkit.plans.panel import SERIES_IDS, filled_long, filled_wide, group_trend, long_panel
from panelkit.vocabulary import (
    DECADE,
    FOCAL_LABEL,
    GROUP_ORDER,
    HIGHEST_SHARE_CODE,
    LOWEST_SHARE_CODE,
    POPULATION_CODE,
    RECENT,
    SECONDARY_ENROLLMENT_CODE,
    SPENDING_CODE,
    year_columns,
)

DECADE_COLUMNS = year_columns(*DECADE)
PEER_GROUPS = [g for g in GROUP_ORDER if g != FOCAL_LABEL]


# -- long panels ---------------------------------------------------------------

def long_cells(panel: DataFrame) -> DataFrame:
    """One row per cleaned row and year 2010-2019, missing cells kept."""
    return long_panel(panel, *DECADE)


def filled_cells(panel: DataFrame) -> DataFrame:
    """Every cleaned series gap-filled over 2010-2019, with ``observed`` marking
    the cells that were present: ``country_code, income_group, indicator_code,
    year, value, observed``."""
    return filled_long(panel, *DECADE, observed=True)


# -- missing values and coverage ------------------------------------------------

def indicator_missing_profile(panel: DataFrame) -> DataFrame:
    """Missing-cell share of every indicator, 2010-2019, before filling."""
    prof = missing_cell_percent(panel, DECADE_COLUMNS, keys=["indicator_code"])
    return prof.select("indicator_code", "n_series", "n_cells", "n_missing", "missing_percent")


def economy_missing_profile(panel: DataFrame) -> DataFrame:
    """Missing-cell share of every economy across its cleaned series, 2010-2019."""
    prof = missing_cell_percent(panel, DECADE_COLUMNS, keys=["country_code", "income_group"])
    return prof.select("country_code", "income_group", "n_series", "n_cells", "n_missing", "missing_percent")


def topic_coverage(panel: DataFrame, series: DataFrame) -> DataFrame:
    """Missing-cell share and series count per catalog topic; rows without a
    catalog entry count under topic NULL."""
    topics = series.select(F.col("series_code").alias("indicator_code"), "topic")
    rows = panel.join(topics, "indicator_code", "left")
    nulls = row_null_count(DECADE_COLUMNS)
    return rows.groupBy("topic").agg(
        F.countDistinct("indicator_code").alias("n_indicators"),
        F.count(F.lit(1)).alias("n_series"),
        F.sum(nulls).cast("long").alias("_missing"),
    ).select(
        "topic", "n_indicators", "n_series",
        (F.col("n_series") * F.lit(len(DECADE_COLUMNS))).alias("n_cells"),
        share_percent(F.col("_missing"), F.col("n_series") * F.lit(len(DECADE_COLUMNS))).alias("missing_percent"),
    )


def indicator_coverage_by_year(panel: DataFrame) -> DataFrame:
    """Economies reporting each indicator per year, observed and after filling,
    and the number of cleaned rows behind them.

    Filling leaves no gap in a row with any value, so every economy with such a
    row counts as filled in all years. Rows are first reduced to one per
    (indicator, economy), all years side by side, so no single indicator is
    gathered in one task.
    """
    present = [F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in DECADE_COLUMNS]
    per_economy = panel.filter(any_present(DECADE_COLUMNS)).groupBy("indicator_code", "country_code").agg(
        *present, F.count(F.lit(1)).alias("_rows"))
    per_indicator = per_economy.groupBy("indicator_code").agg(
        *[F.sum(c).alias(c) for c in DECADE_COLUMNS], F.count(F.lit(1)).alias("n_filled"), F.sum("_rows").alias("n_series"))
    return per_indicator.unpivot(["indicator_code", "n_filled", "n_series"], DECADE_COLUMNS, "_period", "n_observed").select(
        "indicator_code", period_from_name("_period").alias("year"), "n_observed", "n_filled", "n_series")


def income_group_counts(panel: DataFrame) -> DataFrame:
    """Economies and cleaned series per income group: the five display groups
    always (zeros when absent), plus any other group name that occurs."""
    stats = panel.groupBy("income_group").agg(
        F.countDistinct("country_code").alias("n_economies"), F.count(F.lit(1)).alias("n_series"))
    cats = F.broadcast(categories(panel.sparkSession, "income_group", GROUP_ORDER))
    return cats.join(stats, "income_group", "full").select(
        "income_group", "position",
        F.coalesce("n_economies", F.lit(0)).cast("long").alias("n_economies"),
        F.coalesce("n_series", F.lit(0)).cast("long").alias("n_series"),
    )


def panel_preview(panel: DataFrame, rows: int = 6) -> DataFrame:
    """The first rows of the cleaned panel in key order, numbered 1..rows.

    Sorted by country code, indicator code, then the year values ascending with
    missing first. ``limit`` after ``orderBy`` runs as a top-k in each task, so
    only ``rows`` rows per task reach the final sort.
    """
    keys = [F.col("country_code").asc(), F.col("indicator_code").asc()] + [
        F.col(c).asc_nulls_first() for c in DECADE_COLUMNS]
    top = panel.orderBy(*keys).limit(rows)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return numbered.select("position", *panel.columns)


# -- per-series values ---------------------------------------------------------

def series_latest_values(panel: DataFrame) -> DataFrame:
    """Each cleaned series' most recent observed value in 2010-2019 and its year."""
    return panel.select(
        *SERIES_IDS,
        latest_period(DECADE_COLUMNS).cast("int").alias("latest_year"),
        latest_value(DECADE_COLUMNS).alias("latest_value"),
    )


def series_yoy_change(panel: DataFrame) -> DataFrame:
    """Absolute change from the year before of every gap-filled series, 2011-2019."""
    rows = filled_wide(panel, *DECADE)
    cols = DECADE_COLUMNS
    structs = ", ".join(
        f"struct({DECADE[0] + i} AS year, `{cols[i]}` AS value, abs(`{cols[i]}` - `{cols[i - 1]}`) AS abs_change)"
        for i in range(1, len(cols)))
    return rows.selectExpr(*SERIES_IDS, f"inline(array({structs}))")


def series_linear_trend(panel: DataFrame) -> DataFrame:
    """Least-squares line of value on year over each cleaned row's observed cells
    (two or more): slope per year and the line's value at 2010."""
    n, slope, value_at = line_fit(DECADE_COLUMNS)
    return panel.select(
        *SERIES_IDS, n.alias("n_obs"), slope.alias("slope"), value_at(DECADE[0]).alias("value_2010"),
    ).filter(F.col("n_obs") >= 2)


def top_movers(panel: DataFrame, year: int = DECADE[1], k: int = 10) -> DataFrame:
    """Per indicator, the ``k`` largest absolute changes into ``year``.

    Ties break by country code, then value. Spark evaluates ``row_number <= k``
    with a partial top-k in each task before the shuffle, so a hot indicator
    sends at most ``k`` rows per task.
    """
    value, before = F.col(f"x{year}"), F.col(f"x{year - 1}")
    yoy = filled_wide(panel, *DECADE).select(*SERIES_IDS, value.alias("value"), F.abs(value - before).alias("abs_change"))
    order = Window.partitionBy("indicator_code").orderBy(
        F.col("abs_change").desc_nulls_last(), F.col("country_code").asc(), F.col("value").asc())
    ranked = yoy.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("indicator_code", "rank", "country_code", "income_group", "value", "abs_change")


# -- group comparisons ---------------------------------------------------------

def group_trend_all_indicators(panel: DataFrame) -> DataFrame:
    """Count, mean and spread of filled values per group, indicator and year."""
    trend = group_trend(filled_long(panel, *DECADE), with_n=True)
    return trend.select("income_group", "indicator_code", "year", "n", "mean", "sd", "lower", "upper", "position")


def group_yoy_change_all(panel: DataFrame) -> DataFrame:
    """Absolute change of each group's mean filled value from the previous year present."""
    means = group_mean_sd(filled_long(panel, *DECADE), ["income_group", "indicator_code", "year"], "value")
    return lag_abs_change(means.drop("sd"), ["income_group", "indicator_code"], "year", "mean").select(
        "income_group", "indicator_code", "year", "mean", "abs_change")


def focal_gap_to_groups(panel: DataFrame) -> DataFrame:
    """Distance of the focal economy's filled value from each peer group's mean,
    in units and in standard deviations."""
    stats = group_mean_sd(filled_long(panel, *DECADE), ["income_group", "indicator_code", "year"], "value")
    focal = F.max(F.when(F.col("income_group") == FOCAL_LABEL, F.col("mean"))).over(
        Window.partitionBy("indicator_code", "year"))
    peers = stats.withColumn("focal_value", focal).filter(
        F.col("income_group").isin(PEER_GROUPS) & F.col("focal_value").isNotNull()
    ).withColumnsRenamed({"mean": "group_mean", "sd": "group_sd"})
    gap = F.col("focal_value") - F.col("group_mean")
    return peers.select(
        "indicator_code", "year", "income_group", "focal_value", "group_mean", "group_sd",
        gap.alias("gap"),
        F.when(F.col("group_sd").isNotNull() & (F.col("group_sd") != 0), gap / F.col("group_sd")).alias("z"),
    )


def focal_percentile_rank(panel: DataFrame, peer_group: str = "Upper middle income") -> DataFrame:
    """Percentile of the focal economy's filled value among itself and one peer
    group, per indicator and year: ``100 * (below + equal / 2) / peers``."""
    vals = filled_long(panel.filter(F.col("income_group").isin([FOCAL_LABEL, peer_group])), *DECADE)
    focal = vals.filter(F.col("income_group") == FOCAL_LABEL).groupBy("indicator_code", "year").agg(
        F.avg("value").alias("focal_value"))
    v = F.col("value")
    counts = join_summary(vals, focal, ["indicator_code", "year"]).groupBy("indicator_code", "year", "focal_value").agg(
        F.count(F.lit(1)).alias("n_peers"),
        F.count_if(v < F.col("focal_value")).alias("n_below"),
        F.count_if(v == F.col("focal_value")).alias("n_equal"),
    )
    return counts.withColumn(
        "percentile",
        F.lit(100.0) * (F.col("n_below") + F.lit(0.5) * F.col("n_equal")) / F.col("n_peers"),
    ).select("indicator_code", "year", "focal_value", "n_peers", "n_below", "n_equal", "percentile")


def value_histogram(panel: DataFrame, indicator: str = POPULATION_CODE, year: int = DECADE[1],
                    width: float = 1_000_000.0, groups: list[str] | None = None) -> DataFrame:
    """Bins of one indicator's filled values in one year for chosen groups, with
    the focal economy's value as a marker on every row (the mean of its rows if
    it has several, NULL if none)."""
    groups = groups or GROUP_ORDER
    vals = stored_values(filled_long(panel.filter(F.col("indicator_code") == indicator), *DECADE).filter(
        (F.col("year") == year) & F.col("income_group").isin(groups)), "value")
    focal = vals.filter(F.col("income_group") == FOCAL_LABEL).agg(F.avg("value")).scalar()
    return histogram(vals, "value", width).withColumn("focal_value", focal)


# -- distributions of latest values ---------------------------------------------

def latest_recent_values(panel: DataFrame) -> DataFrame:
    """Each cleaned row's latest present value in 2015-2019; rows without one dropped."""
    return panel.select(
        *SERIES_IDS, latest_value(year_columns(*RECENT)).alias("latest_value")
    ).filter(F.col("latest_value").isNotNull())


def indicator_box_by_group(panel: DataFrame) -> DataFrame:
    """Exact box-plot statistics per indicator and group of latest 2015-2019 values."""
    box = box_summary(latest_recent_values(panel), ["indicator_code", "income_group"], "latest_value")
    return box.select("indicator_code", "income_group", "n", "whisker_low", "q1", "median", "q3",
                      "whisker_high", "n_outliers")


def indicator_outliers_by_group(panel: DataFrame) -> DataFrame:
    """Series whose latest 2015-2019 value lies strictly outside its group's fences."""
    out = box_outliers(latest_recent_values(panel), ["indicator_code", "income_group"], "latest_value")
    return out.select("country_code", "income_group", "indicator_code", "latest_value",
                      "lower_fence", "upper_fence")


def approx_box_by_group(panel: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per indicator and group, with bounded memory per group."""
    return approx_quantiles(latest_recent_values(panel), ["indicator_code", "income_group"], "latest_value",
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)


def approx_indicator_deciles(panel: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles 1..9 of each indicator's latest 2015-2019 values."""
    probs = [d / 10 for d in range(1, 10)]
    q = approx_quantiles(latest_recent_values(panel), ["indicator_code"], "latest_value", probs,
                         [f"d{d}" for d in range(1, 10)], accuracy)
    structs = [F.struct(F.lit(d).alias("decile"), F.col(f"d{d}").alias("value")) for d in range(1, 10)]
    return q.select("indicator_code", "n", F.inline(F.array(*structs))).select(
        "indicator_code", "decile", "n", "value")


def approx_economies_per_indicator(facts: DataFrame, exact_below: int = 100,
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct economies reporting each indicator, from a HyperLogLog sketch.

    Where the sketch says the count is small (under ``1.5 * exact_below``) the
    exact distinct count replaces it; only those indicators' rows take part in
    the exact count, so the large ones never need a distinct shuffle.
    """
    years = year_columns(2000, 2021)
    rows = facts.filter(any_present(years)).select("indicator_code", "country_code")
    sketch = rows.groupBy("indicator_code").agg(
        F.approx_count_distinct("country_code", rsd).alias("_approx"))
    small = sketch.filter(F.col("_approx") < F.lit(int(exact_below * 1.5))).select("indicator_code")
    exact = join_summary(rows, small, ["indicator_code"], "left_semi").groupBy("indicator_code").agg(
        F.countDistinct("country_code").alias("_exact"))
    return sketch.join(exact, "indicator_code", "left").select(
        "indicator_code", F.coalesce("_exact", "_approx").cast("long").alias("n_economies"))


# -- pairs of indicators ----------------------------------------------------------

def indicator_pairs(panel: DataFrame, x_code: str, y_code: str, first: int = DECADE[0],
                    last: int = DECADE[1]) -> DataFrame:
    """Every filled value of ``x_code`` paired with every filled value of
    ``y_code`` of the same economy and year: ``country_code, income_group, year, x, y``.

    The pairing joins wide rows on the economy, one join for all years.
    """
    period = year_columns(first, last)
    xs = filled_wide(panel.filter(F.col("indicator_code") == x_code), first, last).select(
        "country_code", "income_group", *[F.col(c).alias(f"x_{c}") for c in period])
    ys = filled_wide(panel.filter(F.col("indicator_code") == y_code), first, last).select(
        "country_code", *[F.col(c).alias(f"y_{c}") for c in period])
    structs = ", ".join(f"struct({int(c[1:])} AS year, `x_{c}` AS x, `y_{c}` AS y)" for c in period)
    return xs.join(ys, "country_code").selectExpr("country_code", "income_group", f"inline(array({structs}))")


def pearson(x: str, y: str) -> Column:
    """Correlation of two columns; NULL where one of them never changes."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def indicator_pair_correlation(panel: DataFrame, a: str = SPENDING_CODE,
                               b: str = SECONDARY_ENROLLMENT_CODE) -> DataFrame:
    """Pearson correlation across economies of two filled indicators, per year."""
    pairs = indicator_pairs(panel, a, b)
    return pairs.groupBy("year").agg(F.count(F.lit(1)).alias("n_pairs"), pearson("x", "y").alias("pearson"))


def spending_enrollment_regression(panel: DataFrame, x_code: str = SPENDING_CODE,
                                   y_code: str = SECONDARY_ENROLLMENT_CODE) -> DataFrame:
    """Least-squares line of enrollment on spending across economies, per year."""
    pairs = indicator_pairs(panel, x_code, y_code)
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.pow(pearson("x", "y"), F.lit(2)).alias("r_squared"),
    ).filter(F.col("n_pairs") >= 2)


def income_share_ratio(panel: DataFrame, high: str = HIGHEST_SHARE_CODE, low: str = LOWEST_SHARE_CODE) -> DataFrame:
    """Highest-to-lowest quintile share ratio per economy and year, summarised
    per group and year (ratio NULL where the lowest share is 0)."""
    pairs = indicator_pairs(panel, high, low)
    ratio = F.when(F.col("y") != 0, F.col("x") / F.col("y"))
    return pairs.withColumn("_ratio", ratio).groupBy("income_group", "year").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("_ratio").alias("mean_ratio"), F.max("_ratio").alias("max_ratio"))


# -- data quality and modelled gaps ------------------------------------------------

# How far above its indicator's median a cell lies, in standard deviations of the logarithm, if its
# whole series may be wrong; and how many of these lie between the quartiles of a bell curve.
SPREADS, QUARTILE_SPREADS = 5.0, 1.349


def unit_slip_candidates(panel: DataFrame, factor: float = 100.0, accuracy: int = 1000) -> DataFrame:
    """Observed cells more than ``factor`` times as high as they should be.

    A cell is measured against the median of the other cells of its own series,
    so that large economies don't stand out; a thousandfold unit slip clears the
    factor easily. The only cell of a series is measured against the median of
    its indicator and year, which comes from a mergeable sketch. So are all others,
    since a whole series can be wrong, but these must also lie ``SPREADS`` times as
    far above the median as the indicator's values usually spread. Cells whose
    typical value isn't positive are never candidates. ``corrected_value`` is the
    value divided by 1000.
    """
    def median_without(col: str) -> str:
        others = f"sort_array(array_compact(array({', '.join(c for c in DECADE_COLUMNS if c != col)})))"
        middle = lambda shift: f"try_element_at({others}, int((size({others}) + {shift}) div 2))"
        return f"IF(size({others}) > 0, ({middle(1)} + {middle(2)}) / 2, NULL)"

    structs = ", ".join(f"struct({period_of(c)} AS year, {c} AS value, {median_without(c)} AS own)" for c in DECADE_COLUMNS)
    cells = panel.selectExpr(*SERIES_IDS, f"inline(array({structs}))").filter(F.col("value").isNotNull())
    common_values = cells.groupBy("indicator_code", "year").agg(sketch_quantiles("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    low, common, upper = (F.col("_q")[k] for k in range(3))
    above = lambda typical: (typical > 0) & (F.col("value") > F.lit(factor) * typical)
    outside = above(common) & (low > 0) & (F.log(F.col("value") / common) > SPREADS * F.log(upper / low) / QUARTILE_SPREADS)
    measured = join_summary(cells, common_values, ["indicator_code", "year"]).withColumn(
        "typical_value", F.when(~above(F.col("own")) & outside, common).otherwise(F.coalesce("own", common)))
    high = above(F.col("typical_value"))
    return measured.filter(high).select(
        "country_code", "income_group", "indicator_code", "year", "value", "typical_value",
        (F.col("value") / F.col("typical_value")).alias("ratio"),
        (F.col("value") / F.lit(1000.0)).alias("corrected_value"),
    )


def regression_gap_fill(panel: DataFrame) -> DataFrame:
    """Fill missing cells from a fitted model of the indicator instead of neighbours.

    The model is a line per series with a slope shared by all series of the
    indicator (pooled within-series least squares): each series keeps its own
    level, and the indicator's common trend carries it into missing years. A
    series with a single observation takes its level from that observation. The
    pooled slope is a two-phase aggregate per indicator; everything else is
    row-wise. ``method`` tells observed cells from modelled ones.
    """
    m = line_moments(DECADE_COLUMNS)
    rows = panel.select(*SERIES_IDS, *DECADE_COLUMNS,
                        m["mean_t"].alias("_mt"), m["mean_y"].alias("_my"),
                        m["sxx"].alias("_sxx"), m["sxy"].alias("_sxy"))
    slopes = rows.groupBy("indicator_code").agg(
        F.when(F.sum("_sxx") > 0, F.sum("_sxy") / F.sum("_sxx")).otherwise(F.lit(0.0)).alias("slope"))
    fitted = join_summary(rows, slopes, ["indicator_code"])
    structs = []
    for c in DECADE_COLUMNS:
        year = int(c[1:])
        model = F.col("_my") + F.col("slope") * (F.lit(float(year)) - F.col("_mt"))
        structs.append(F.struct(
            F.lit(year).alias("year"),
            F.coalesce(F.col(c), model).alias("value"),
            F.when(F.col(c).isNotNull(), F.lit("observed")).otherwise(F.lit("model")).alias("method"),
        ))
    return fitted.select(*SERIES_IDS, "slope", F.inline(F.array(*structs))).select(
        *SERIES_IDS, "year", "value", "method", F.col("slope").alias("indicator_slope"))




# A pooled slope's denominator is in squared years; two distinct years of one
# series already give at least 0.5, so anything below this is rounding noise.
MIN_POOLED_SXX = 1e-9

# The model counts as better on a cell only when its error is smaller by more
# than this fraction; equal predictions reached by different arithmetic (a
# series with two observations, where both methods give the other one) differ
# only in the last bits and are a tie.
CLEAR_WIN = 1e-9


def gap_fill_accuracy(panel: DataFrame) -> DataFrame:
    """Leave-one-out accuracy of the two ways of filling a gap, per indicator.

    Every observed 2010-2019 cell of a series with at least two observations is
    hidden in turn and predicted from the rest of its series: by the carried
    value (latest earlier observation, else the earliest later one, as gap
    filling does) and by the pooled-trend model of ``regression_gap_fill``
    refitted without that cell. The refit is exact and row-wise: hiding one
    cell changes only its own series' centred sums (a one-point downdate), so
    the indicator's pooled slope without it is the indicator's totals less that
    change. The only shuffles are the per-indicator totals and the final
    per-indicator summary, both partial aggregates.

    Columns: ``indicator_code, n_series, n_cells, carried_mae, model_mae,
    carried_rmse, model_rmse, n_model_better`` (cells where the model's error is
    smaller by more than ``CLEAR_WIN`` of the carried error).
    """
    m = line_moments(DECADE_COLUMNS)
    rows = panel.select(
        "indicator_code", *DECADE_COLUMNS,
        *[c.alias(f"_carry{i}") for i, c in enumerate(fill_down_up_excluding(DECADE_COLUMNS))],
        m["n"].alias("_n"), m["mean_t"].alias("_mt"), m["mean_y"].alias("_my"),
        m["sxx"].alias("_sxx"), m["sxy"].alias("_sxy"),
    ).filter(F.col("_n") >= 2)
    totals = rows.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("_sxx").alias("_tot_sxx"), F.sum("_sxy").alias("_tot_sxy"))
    cells = F.inline(F.array(*[
        F.struct(F.lit(float(period_of(c))).alias("_t"), F.col(c).alias("_y"), F.col(f"_carry{i}").alias("_carry"))
        for i, c in enumerate(DECADE_COLUMNS)
    ]))
    held = join_summary(rows, totals, ["indicator_code"]).select(
        "indicator_code", "n_series", "_n", "_mt", "_my", "_sxx", "_sxy", "_tot_sxx", "_tot_sxy", cells,
    ).filter(F.col("_y").isNotNull())
    scale = F.col("_n") / (F.col("_n") - F.lit(1))
    dt, dy = F.col("_t") - F.col("_mt"), F.col("_y") - F.col("_my")
    rest_mt = (F.col("_n") * F.col("_mt") - F.col("_t")) / (F.col("_n") - F.lit(1))
    rest_my = (F.col("_n") * F.col("_my") - F.col("_y")) / (F.col("_n") - F.lit(1))
    rest_sxx = F.col("_sxx") - scale * dt * dt
    rest_sxy = F.col("_sxy") - scale * dt * dy
    den = F.col("_tot_sxx") - F.col("_sxx") + rest_sxx
    slope = F.when(den > F.lit(MIN_POOLED_SXX), (F.col("_tot_sxy") - F.col("_sxy") + rest_sxy) / den).otherwise(0.0)
    model = rest_my + slope * (F.col("_t") - rest_mt)
    errs = held.select(
        "indicator_code", "n_series",
        (F.col("_carry") - F.col("_y")).alias("_ec"), (model - F.col("_y")).alias("_em"))
    return errs.groupBy("indicator_code").agg(
        F.max("n_series").alias("n_series"),
        F.count(F.lit(1)).alias("n_cells"),
        F.avg(F.abs("_ec")).alias("carried_mae"),
        F.avg(F.abs("_em")).alias("model_mae"),
        F.sqrt(F.avg(F.col("_ec") * F.col("_ec"))).alias("carried_rmse"),
        F.sqrt(F.avg(F.col("_em") * F.col("_em"))).alias("model_rmse"),
        F.count_if(F.abs("_em") < F.abs("_ec") * F.lit(1.0 - CLEAR_WIN)).alias("n_model_better"),
    )
