"""Profit forecasts and anomaly flags per organisation, from its own history.

Forecasts are read off each organisation's gap-filled series, one row at a time;
anomalies are windows over its org-day rows. Both are bounded by the history length,
not by the data volume.

Forecast model, per organisation and measure: ordinary least squares of the daily
value on the day index (closed form from five sums), plus the mean residual of each
weekday as a seasonal term.

Anomalies: an org-day whose profit lies ``z`` or more standard deviations from the
mean of the organisation's previous ``window`` days of org-day rows (with at least
``min_days`` of them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arari.functions.dates import check_range, last_days
from arari.operators.series import ORG_COLUMNS, fill_series
from arari.plans.reports import org_day_rows
from arari.sources.ledger import Ledger

MEASURES = ("sales_amount", "profit_amount")


def _fit(series: DataFrame, days: int) -> DataFrame:
    """Per organisation and measure: intercept ``a``, slope ``b`` and seven weekday effects ``e``.

    The series has a point for each of the ``days`` days, so a point's place is its day index, and effect k belongs to
    the days whose index leaves k when divided by 7.
    """
    st, stt = days * (days - 1) / 2, days * (days - 1) * (2 * days - 1) / 6
    den = days * stt - st * st
    places = F.array(*[F.sequence(F.lit(k), F.lit(days - 1), F.lit(7)) for k in range(min(7, days))])

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    def fitted(df: DataFrame, m: str) -> DataFrame:
        a, b, y = F.col(f"a_{m}"), F.col(f"b_{m}"), F.col(f"y_{m}")
        df = df.withColumn(f"y_{m}", F.transform("points", lambda x: x[m].cast("double")))
        slope = (days * total(F.transform(y, lambda v, t: v * t)) - st * total(y)) / den if den else F.lit(0.0)
        df = df.withColumn(f"b_{m}", slope).withColumn(f"a_{m}", (total(y) - b * st) / days)
        effect = F.transform(places, lambda p: total(F.transform(p, lambda t: F.get(y, t) - (a + b * t))) / F.size(p))
        return df.withColumn(f"e_{m}", effect)

    for m in MEASURES:
        series = fitted(series, m)
    return series.select(*ORG_COLUMNS, *[f"{x}_{m}" for m in MEASURES for x in "abe"])


def profit_forecast(ledger: Ledger, as_of, history_days: int = 365, horizon: int = 30) -> DataFrame:
    """Daily sales and profit forecasts for the ``horizon`` days after ``as_of``.

    History: the gap-filled org-day series of the ``history_days`` days ending at
    ``as_of`` (organisations with at least one row in it).
    """
    start, end = last_days(as_of, history_days)
    model = _fit(fill_series(org_day_rows(ledger, start, end), start, end), history_days)
    t = F.col("t")
    future = model.select("*", F.explode(F.sequence(F.lit(history_days), F.lit(history_days + horizon - 1))).alias("t"))
    return future.select(
        *ORG_COLUMNS,
        F.date_add(F.lit(start), t).alias("target_date"),
        *[
            (F.col(f"a_{m}") + F.col(f"b_{m}") * t + F.coalesce(F.get(f"e_{m}", t % 7), F.lit(0.0))).alias(
                "forecast_" + m.replace("_amount", "")
            )
            for m in MEASURES
        ],
        F.col("b_profit_amount").alias("profit_slope_per_day"),
        F.lit(history_days).alias("history_days"),
    )


def profit_anomalies(ledger: Ledger, start, end, window: int = 30, z: float = 3.0, min_days: int = 7) -> DataFrame:
    """Org-days of [start, end] whose profit is far from the organisation's recent history."""
    s, e = check_range(start, end)
    rows = org_day_rows(ledger, s - dt.timedelta(days=window), e)
    day = F.datediff(F.col("target_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy(*ORG_COLUMNS).orderBy(day).rangeBetween(-window, -1)
    p = F.col("profit_amount").cast("double")
    scored = rows.select(
        *ORG_COLUMNS,
        "target_date",
        "profit_amount",
        F.avg(p).over(w).alias("baseline_mean"),
        F.stddev_samp(p).over(w).alias("baseline_stddev"),
        F.count(p).over(w).cast("int").alias("baseline_days"),
    ).where(F.col("target_date") >= F.lit(s))
    zscore = (F.col("profit_amount").cast("double") - F.col("baseline_mean")) / F.col("baseline_stddev")
    flagged = scored.where((F.col("baseline_days") >= min_days) & (F.col("baseline_stddev") > 0)).withColumn("z_score", zscore)
    return flagged.where(F.abs("z_score") >= z).withColumn(
        "direction", F.when(F.col("z_score") > 0, F.lit("high")).otherwise(F.lit("low"))
    )

