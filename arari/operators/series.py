"""Gap-filled profit series per organisation and their statistics.

A series has one point per calendar day of a window for every organisation with at
least one org-day row in it. The plan groups each organisation's rows once (at most one
row per day) and fills the days between them inside the organisation's row, so only days
with reports are ever shuffled, sorted or held by a task. Statistics, chart bounds and
forecasts are read off the filled series of one row at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from arari.functions.money import ratio
from arari.sources.ledger import ORG
from arari.sources.schema import AMOUNT_SUM, PROFIT, TOTAL_SUM

NAMES = ["company_name", "warehouse_name"]
ORG_COLUMNS = ["company_id", "company_name", "warehouse_base_id", "warehouse_name"]
POINT = ["target_date", "sales_amount", "cost_amount", "profit_amount", "profit_margin"]


def fill_series(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per organisation of ``rows`` with ``points``, one for every day of [start, end] in order.

    Missing days get zero amounts and margin and are marked as ``filled``. The array is bounded by the window length.
    """
    kinds = {"sales_amount": AMOUNT_SUM, "cost_amount": AMOUNT_SUM, "profit_amount": PROFIT, "profit_margin": DoubleType()}
    own = F.struct("target_date", *[F.coalesce(c, F.lit(0)).cast(k).alias(c) for c, k in kinds.items()],
                   F.col("profit_amount").isNull().alias("filled"))

    def empty(first: F.Column, until: F.Column) -> F.Column:
        """Points of the days from ``first`` to the one before ``until``."""
        days = F.when(first < until, F.sequence(first, F.date_sub(until, 1))).otherwise(F.array().cast("array<date>"))
        zeros = [F.lit(0).cast(k).alias(c) for c, k in kinds.items()]
        return F.transform(days, lambda d: F.struct(d.alias("target_date"), *zeros, F.lit(True).alias("filled")))

    def with_gap(point: F.Column, i: F.Column) -> F.Column:
        """A day and the empty days up to the next one; of copies of a day the last one counts."""
        day, following = point["target_date"], F.coalesce(F.get("days", i + 1)["target_date"], F.lit(end + dt.timedelta(days=1)))
        return F.when(day < following, F.concat(F.array(point), empty(F.date_add(day, 1), following))).otherwise(empty(day, day))

    per_org = rows.groupBy(*ORG_COLUMNS).agg(F.array_sort(F.collect_list(own)).alias("days"))
    before = F.array(empty(F.lit(start), F.get("days", F.lit(0))["target_date"]))
    return per_org.select(*ORG_COLUMNS, F.flatten(F.concat(before, F.transform("days", with_gap))).alias("points"))


def flat_series(series: DataFrame, start: dt.date) -> DataFrame:
    """The series with one row per organisation and day, and ``point_index`` (0-based day)."""
    return series.select(*ORG_COLUMNS, F.inline("points")).select(
        *ORG_COLUMNS, *POINT, F.datediff("target_date", F.lit(start)).alias("point_index"), "filled")


def _with_stats(series: DataFrame) -> DataFrame:
    best = F.transform("points", lambda x: F.struct((-x["profit_amount"]).alias("k"), x["target_date"].alias("d"), x["profit_amount"].alias("v")))
    worst = F.transform("points", lambda x: F.struct(x["profit_amount"].alias("k"), x["target_date"].alias("d")))
    total = F.aggregate("points", F.lit(0).cast(TOTAL_SUM), lambda so_far, x: (so_far + x["profit_amount"]).cast(TOTAL_SUM))
    return _finish_stats(series.select(
        "*", F.array_min(best).alias("_max"), F.array_min(worst).alias("_min"), total.alias("total_profit"), F.size("points").alias("days_count")))


def _finish_stats(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if not c.startswith("_") and c not in ("total_profit", "days_count")],
        F.col("_max.v").alias("max_profit"),
        F.col("_max.d").alias("max_date"),
        F.col("_min.k").alias("min_profit"),
        F.col("_min.d").alias("min_date"),
        "total_profit",
        (F.col("total_profit").cast("double") / F.col("days_count").cast("double")).alias("avg_profit"),
        "days_count",
    )


def series_stats(series: DataFrame) -> DataFrame:
    """Per organisation: max/min profit with the earliest date on ties, total, mean, day count."""
    return _with_stats(series).drop("points")


def collect_series(series: DataFrame) -> DataFrame:
    """One row per organisation holding its date-ordered points and its statistics."""
    return _with_stats(series).withColumn("points", F.transform("points", lambda x: F.struct(*[x[c].alias(c) for c in POINT])))


def overall_stats(stats: DataFrame, days: int) -> DataFrame:
    """One row across organisations (none when there is none).

    Best and worst single organisation-days; ties go to the first organisation by
    company name, warehouse name, then ids.
    """
    g = stats.agg(
        F.count(F.lit(1)).cast("long").alias("org_count"),
        F.sum("total_profit").cast("decimal(38,3)").alias("total_profit"),
        F.min(
            F.struct(
                (-F.col("max_profit")).alias("k"),
                *[F.col(c) for c in ("company_name", "warehouse_name", "company_id", "warehouse_base_id")],
                F.col("max_profit").alias("v"),
                F.col("max_date").alias("d"),
            )
        ).alias("_best"),
        F.min(
            F.struct(
                F.col("min_profit").alias("k"),
                *[F.col(c) for c in ("company_name", "warehouse_name", "company_id", "warehouse_base_id")],
                F.col("min_date").alias("d"),
            )
        ).alias("_worst"),
    ).where(F.col("org_count") > 0)
    return g.select(
        "org_count",
        "total_profit",
        (F.col("total_profit").cast("double") / (F.col("org_count") * F.lit(days)).cast("double")).alias("avg_profit"),
        F.col("_best.v").alias("best_profit"),
        F.col("_best.d").alias("best_date"),
        F.col("_best.company_id").alias("best_company_id"),
        F.col("_best.warehouse_base_id").alias("best_warehouse_base_id"),
        F.col("_worst.k").alias("worst_profit"),
        F.col("_worst.d").alias("worst_date"),
        F.col("_worst.company_id").alias("worst_company_id"),
        F.col("_worst.warehouse_base_id").alias("worst_warehouse_base_id"),
        F.concat_ws(" - ", "_best.company_name", "_best.warehouse_name").alias("best_label"),
        F.concat_ws(" - ", "_worst.company_name", "_worst.warehouse_name").alias("worst_label"),
    )


def top_orgs(stats: DataFrame, n: int = 3) -> DataFrame:
    """The n organisations with the highest total profit, ranked from 1 (a top-k report)."""
    top = stats.orderBy(F.col("total_profit").desc(), *ORG).limit(n)
    ranked = top.select(
        F.posexplode(
            F.array_sort(
                F.collect_list(
                    F.struct((-F.col("total_profit")).alias("k"), *[F.col(c) for c in ORG_COLUMNS], "total_profit")
                )
            )
        ).alias("pos", "t")
    )
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        "t.company_id",
        "t.company_name",
        "t.warehouse_base_id",
        "t.warehouse_name",
        "t.total_profit",
    )


def profit_share(stats: DataFrame) -> DataFrame:
    """Each organisation's share of the summed total profit (null when the sum is 0).

    The sum is a scalar subquery, evaluated once and read by every row.
    """
    total = stats.agg(F.sum("total_profit")).scalar()
    return stats.select(
        *ORG_COLUMNS,
        "total_profit",
        "avg_profit",
        ratio(F.col("total_profit"), total).alias("profit_ratio"),
    )


def scale_series(
    series: DataFrame, start: dt.date, width: int = 60, height: int = 15, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Chart coordinates per point: sign class, axis bounds and grid position.

    Bounds pad each series' range by 10%; an all-zero series uses -100..100 and a
    constant c uses 0.9c..1.1c (ordered). Shared ``bounds`` replace them.
    """
    v = F.col("profit_amount").cast("double")
    profits = F.transform("points", lambda x: x["profit_amount"].cast("double"))
    j = series.select(
        *ORG, "points", F.array_min(profits).alias("mn"), F.array_max(profits).alias("mx"), F.size("points").alias("n")
    )
    if bounds is not None:
        lo_e, hi_e = F.lit(float(bounds[0])), F.lit(float(bounds[1]))
    else:
        mn, mx = F.col("mn"), F.col("mx")
        pad = (mx - mn) * F.lit(0.1)
        lo_e = (
            F.when(mn != mx, mn - pad)
            .when(mn == F.lit(0.0), F.lit(-100.0))
            .otherwise(F.least(mn * F.lit(0.9), mn * F.lit(1.1)))
        )
        hi_e = (
            F.when(mn != mx, mx + pad)
            .when(mn == F.lit(0.0), F.lit(100.0))
            .otherwise(F.greatest(mn * F.lit(0.9), mn * F.lit(1.1)))
        )
    j = j.select(*ORG, "n", lo_e.alias("lo"), hi_e.alias("hi"), F.inline("points"))
    j = j.withColumn("point_index", F.datediff("target_date", F.lit(start)))
    i = F.col("point_index").cast("double")
    x = F.when(F.col("n") == 1, F.lit(width // 2)).otherwise(
        F.floor(i / (F.col("n") - 1).cast("double") * F.lit(float(width - 1)))
    )
    y = F.floor((F.col("hi") - v) / (F.col("hi") - F.col("lo")) * F.lit(float(height - 1)))
    sign = F.when(F.col("profit_amount") > 0, F.lit("●")).when(F.col("profit_amount") == 0, F.lit("○")).otherwise(F.lit("▼"))
    return j.select(
        "company_id",
        "warehouse_base_id",
        "target_date",
        "profit_amount",
        "point_index",
        x.cast("int").alias("x"),
        y.cast("int").alias("y"),
        sign.alias("sign"),
        "lo",
        "hi",
    )
