"""The cells' past: which value held from when to when, and analyses of past states.

The history is built from the feed in one pass, not by merging release after release: a
release holds until the cell's next one. Any past state is a filter on the history. Many
past states together need each series once for every time it changes, not once a state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.aggregate import group_mean_sd, with_band
from panelkit.plans.panel import filled_long
from panelkit.plans.releases import CELL_KEYS, normalized_feed
from panelkit.streaming.releases import panel_from_cells
from panelkit.vocabulary import ENROLLMENT_CODES, RECENT

HISTORY_COLUMNS = [*CELL_KEYS, "value", "release_id", "valid_from", "valid_to"]


def effective_releases(releases: DataFrame) -> DataFrame:
    """The releases that took effect, each with ``valid_to``, the time of the cell's next.

    Of several at the same instant the largest id counts. The next time is searched within
    the release's day first and then among the cell's days, so that a cell revised over and
    over isn't sorted in one task.
    """
    instants = normalized_feed(releases).groupBy(*CELL_KEYS, "released_at").agg(
        F.max(F.struct("release_id", "action", "value")).alias("_w")).withColumn("_day", F.to_date("released_at"))
    later = F.lead("released_at").over(Window.partitionBy(*CELL_KEYS, "_day").orderBy("released_at"))
    days = instants.groupBy(*CELL_KEYS, "_day").agg(F.min("released_at").alias("_first")).select(
        *CELL_KEYS, "_day", F.lead("_first").over(Window.partitionBy(*CELL_KEYS).orderBy("_day")).alias("_next_day"))
    return instants.withColumn("_later", later).join(days, [*CELL_KEYS, "_day"]).select(
        *CELL_KEYS, F.when(F.col("_w.action") == "upsert", F.col("_w.value")).alias("value"),
        F.col("_w.release_id").alias("release_id"), F.col("released_at").alias("valid_from"),
        F.coalesce("_later", "_next_day").alias("valid_to"))


def cell_value_history(base: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per value of a cell and the time in which it held, ``valid_to`` exclusive.

    Base values have no ``valid_from`` and hold until the cell's first release; a release
    that removes its cell has no value.
    """
    first = normalized_feed(releases).groupBy(*CELL_KEYS).agg(F.min("released_at").alias("valid_to"))
    start = base.join(first, CELL_KEYS, "left").select(
        *CELL_KEYS, "value", F.lit(None).cast("long").alias("release_id"),
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return start.unionByName(effective_releases(releases))


def holds_before(moment: Column | str) -> Column:
    """Whether a row of the history is a cell's value just before ``moment``."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    begun = F.col("valid_from").isNull() | (F.col("valid_from") < moment)
    return F.col("value").isNotNull() & begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))


def cells_before(history: DataFrame, moment: Column) -> DataFrame:
    """The cells as they were just before ``moment``."""
    return history.where(holds_before(moment)).select(*CELL_KEYS, "value", "release_id", F.col("valid_from").alias("released_at"))


def enrollment_trend_vintages(history: DataFrame, economies: DataFrame, releases: DataFrame) -> DataFrame:
    """The enrollment trend at the end of each calendar month that has a release.

    ``history`` may be limited to the enrollment series; the months come from all releases.
    A series is filled once for each stretch of months in which none of its cells changes,
    and then counts in every vintage of that stretch.
    """
    months = releases.agg(F.collect_set(F.trunc("released_at", "month")).alias("months")).scalar()
    panel = panel_from_cells(steady_cells(history, months), economies, ENROLLMENT_CODES, *RECENT, per=["since", "until"])
    panel = panel.withColumn("vintages", F.array_intersect(F.expr("sequence(since, add_months(until, -1), interval 1 month)"), months))
    long = filled_long(panel, *RECENT, ids=["vintages", "country_code", "income_group", "indicator_code"])
    trend = with_band(group_mean_sd(long.withColumn("vintage", F.explode("vintages")),
                                    ["vintage", "income_group", "indicator_code", "year"], "value", with_n=True))
    return trend.select("vintage", "income_group", "indicator_code", "year", F.col("n").alias("n_economies"), "mean", "sd", "lower", "upper")


def steady_cells(history: DataFrame, months: Column) -> DataFrame:
    """The recent enrollment cells of every stretch of months in which their series stays the same.

    Stretches go from the month ``since`` to before the month ``until``, and a month counts
    as it was at its end. ``months`` lists those in question. Several values of a cell hold
    for the same time, so their mean stands for them, and no series has more than a few rows
    a month.
    """
    periods = history.where(F.col("indicator_code").isin(ENROLLMENT_CODES) & F.col("year").between(*RECENT) & F.col("value").isNotNull()).select(
        *CELL_KEYS, "value", F.coalesce(F.trunc("valid_from", "month"), F.array_min(months)).alias("_from"),
        F.coalesce(F.trunc("valid_to", "month"), F.add_months(F.array_max(months), 1)).alias("_to")
    ).where("_from < _to").groupBy(*CELL_KEYS, "_from", "_to").agg(F.avg("value").alias("value"))
    series = Window.partitionBy("country_code", "indicator_code")
    turns = F.array_union(F.collect_set("_from").over(series), F.collect_set("_to").over(series))
    return periods.withColumn("_turns", turns).select(
        *CELL_KEYS, "value", "_turns", F.explode(F.filter("_turns", lambda t: (t >= F.col("_from")) & (t < F.col("_to")))).alias("since")
    ).withColumn("until", F.array_min(F.filter("_turns", lambda t: t > F.col("since")))).drop("_turns")
