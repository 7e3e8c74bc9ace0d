"""Integrity and data-quality checks over the ledger.

Parquet enforces no keys, so the schema's constraints become checks that return the
offending rows or counts. Foreign-key checks on items go through the distinct key
values first: the distinct header ids of an item table are pre-aggregated map-side,
anti-joined with the header ids, and only the (small) set of missing values is joined
back to the items. A header that carries a large share of all lines therefore never
lands whole in one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.functions.dates import as_date
from arari.operators.lines import distinct_items
from arari.sources.ledger import COST, KEY, SALES, Ledger, side
from arari.sources.schema import LEDGER_TABLES, SCHEMAS, SIZE_MAX


def references() -> list[tuple[str, str, str]]:
    """(child table, foreign-key column, parent table) for the eight ledger references."""
    refs = []
    for sd in (SALES, COST):
        refs += [
            (sd.headers, "company_id", "companies"),
            (sd.headers, "warehouse_base_id", "warehouse_bases"),
            (sd.headers, sd.title_col, sd.titles),
        ]
    for sd in (SALES, COST):
        refs.append((sd.items, sd.header_fk, sd.headers))
    return refs


def missing_values(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """Distinct non-null values of child[fk] absent from parent.id."""
    values = child.select(F.col(fk).alias("v")).where(F.col("v").isNotNull()).distinct()
    return values.join(parent.select(F.col("id").alias("v")), "v", "left_anti")


def orphan_rows(ledger: Ledger) -> DataFrame:
    """Rows whose foreign key points to no row of the referenced table (distinct rows)."""
    out = None
    for child_name, fk, parent_name in references():
        child = ledger[child_name]
        missing = missing_values(child, fk, ledger[parent_name])
        rows = (
            child.select(F.col("id").alias("row_id"), F.col(fk).alias("v"))
            .join(missing, "v", "left_semi")
            .select(
                F.lit(child_name).alias("table_name"),
                F.lit(fk).alias("fk_column"),
                "row_id",
                F.col("v").alias("missing_value"),
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def duplicate_keys(ledger: Ledger) -> DataFrame:
    """Header natural keys (company, warehouse, day, title) held by two or more headers."""
    out = None
    for sd in (SALES, COST):
        g = (
            ledger.headers(sd)
            .groupBy(*KEY, F.col(sd.title_col).alias("title_id"))
            .agg(
                F.count(F.lit(1)).alias("header_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
            .where(F.col("header_count") > 1)
            .select(F.lit(sd.name).alias("side"), *KEY, "title_id", "header_count", "min_id", "max_id")
        )
        out = g if out is None else out.unionByName(g)
    return out


def row_reasons(df: DataFrame, table: str) -> DataFrame:
    """Reasons each row breaks the ledger's null and length rules (array, maybe empty)."""
    schema_cols = [f.name for f in SCHEMAS[table].fields if f.name not in ("created_at", "updated_at")]
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in schema_cols if c != "size"]
    if "size" in schema_cols:
        checks.append(F.when(F.char_length("size") > SIZE_MAX, F.lit("length:size")))
    return df.withColumn("_reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))


CONFORM_TABLES = (SALES.headers, SALES.items, COST.headers, COST.items)


def conform_split(ledger: Ledger, table: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(good rows with missing audit stamps set to ``now``, rejected (table_name, row_id, reason))."""
    df = row_reasons(ledger[table], table)
    stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    good = (
        df.where(F.size("_reasons") == 0)
        .drop("_reasons")
        .withColumn("created_at", F.coalesce("created_at", stamp))
        .withColumn("updated_at", F.coalesce("updated_at", stamp))
    )
    rejected = df.where(F.size("_reasons") > 0).select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode("_reasons").alias("reason")
    )
    return good, rejected.distinct()


def conform_rows(ledger: Ledger, now: dt.datetime) -> DataFrame:
    """Rejected rows with reasons for the four ledger fact tables."""
    out = None
    for t in CONFORM_TABLES:
        _, rej = conform_split(ledger, t, now)
        out = rej if out is None else out.unionByName(rej)
    return out


def integrity_report(ledger: Ledger) -> DataFrame:
    """22 counts: primary keys, unique codes, natural keys and foreign keys of the ledger.

    Every row names the keys that it holds and those that it refers to, and all of them are counted together, so each
    table is read once. Counting begins before rows move, so a key that very many rows refer to is a few rows then.
    Checks go by number until they are counted, because every key is held in memory together with its check.
    """
    checks = [("pk", t, ["id"]) for t in LEDGER_TABLES]
    checks += [("code", t, ["code"]) for t in LEDGER_TABLES if "code" in SCHEMAS[t].fieldNames()]
    checks += [("natural_key", sd.headers, [*KEY, sd.title_col]) for sd in (SALES, COST)]
    checks += [(f"fk:{fk}", child, [fk]) for child, fk, _ in references()]

    numbers = {(c, t): i for i, (c, t, _) in enumerate(checks)}

    def entry(check: str, table: str, columns: list[str], held: bool = False) -> F.Column:
        key = F.array(*[F.col(c).cast("string") for c in columns])
        found = F.struct(F.lit(numbers[check, table]).alias("number"), key.alias("key"),
                         F.lit(0 if held else 1).alias("n"), F.lit(held).alias("held"))
        return F.when(F.col(columns[0]).isNotNull(), found) if check.startswith("fk:") else found

    kind = "number int, key array<string>, n int, held boolean"
    rows = ledger.companies.sparkSession.createDataFrame([(i, [], 0, True) for i in numbers.values()], kind)  # for zero counts
    for table in LEDGER_TABLES:
        own = [entry(c, t, cols) for c, t, cols in checks if t == table]
        own += [entry(f"fk:{fk}", child, ["id"], held=True) for child, fk, parent in references() if parent == table]
        rows = rows.unionByName(ledger[table].select(F.inline(F.array_compact(F.array(*own)))))
    keys = rows.groupBy("number", "key").agg(F.sum("n").alias("n"), F.max("held").alias("held"))
    refers = F.col("number").isin([i for (c, _), i in numbers.items() if c.startswith("fk:")])
    broken = F.when(refers, ~F.col("held")).otherwise(F.col("n") > 1)
    counts = keys.groupBy("number").agg(F.sum(F.when(broken, F.col("n")).otherwise(0)).cast("long").alias("violating_rows"))
    names = F.array(*[F.struct(F.lit(c).alias("check_name"), F.lit(t).alias("table_name")) for c, t in numbers])
    return counts.select(F.get(names, F.col("number")).alias("of"), "violating_rows").select("of.*", "violating_rows")


def outlier_items(ledger: Ledger, hi=1_000_000) -> DataFrame:
    """Distinct items of both sides whose amount is above ``hi`` or below zero."""
    out = None
    for sd in (SALES, COST):
        items = distinct_items(ledger, sd, ["amount"])
        o = items.where((F.col("amount") > F.lit(hi)) | (F.col("amount") < 0)).select(
            F.lit(sd.items).alias("table_name"),
            F.col("item_id").alias("id"),
            "amount",
            F.when(F.col("amount") > F.lit(hi), F.lit("high")).otherwise(F.lit("negative")).alias("reason"),
        )
        out = o if out is None else out.unionByName(o)
    return out


def clamp_items(ledger: Ledger, s, hi=100_000) -> DataFrame:
    """One side's distinct item rows with the amount capped at ``hi`` and negatives set to 0."""
    sd = side(s)
    a = F.col(sd.amount_col)
    fixed = F.when(a > F.lit(hi), F.lit(hi)).when(a < 0, F.lit(0)).otherwise(a).cast("decimal(13,3)")
    return ledger.items(sd).distinct().withColumn(sd.amount_col, fixed)


def clamp_amounts(ledger: Ledger, hi=100_000) -> DataFrame:
    """amount_before / amount_after for every distinct item of both sides."""
    out = None
    for sd in (SALES, COST):
        a = F.col("amount")
        after = F.when(a > F.lit(hi), F.lit(hi)).when(a < 0, F.lit(0)).otherwise(a).cast("decimal(13,3)")
        c = distinct_items(ledger, sd, ["amount"]).select(
            F.lit(sd.items).alias("table_name"),
            F.col("item_id").alias("id"),
            F.col("amount").alias("amount_before"),
            after.alias("amount_after"),
        )
        out = c if out is None else out.unionByName(c)
    return out


def loss_checks(report: DataFrame) -> DataFrame:
    """Org-day rows with negative sales, negative cost or a loss."""
    flags = report.select(
        *KEY,
        (F.col("sales_amount") < 0).cast("long").alias("negative_sales"),
        (F.col("cost_amount") < 0).cast("long").alias("negative_costs"),
        (F.col("sales_amount") < F.col("cost_amount")).cast("long").alias("loss_days"),
    )
    return flags.where((F.col("negative_sales") + F.col("negative_costs") + F.col("loss_days")) > 0)


def _org_day_flags(ledger: Ledger, since: dt.date | None = None) -> DataFrame:
    """Distinct org-day keys with a header on either side, flagged per side."""
    parts = []
    for sd in (SALES, COST):
        h = ledger.headers(sd)
        if since is not None:
            h = h.where(F.col("target_date") >= F.lit(since))
        parts.append(
            h.select(
                *KEY,
                F.lit(1 if sd is SALES else 0).alias("has_sales"),
                F.lit(1 if sd is COST else 0).alias("has_cost"),
            )
        )
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy(*KEY)
        .agg(F.max("has_sales").alias("has_sales"), F.max("has_cost").alias("has_cost"))
    )


def daily_quality(ledger: Ledger, as_of) -> DataFrame:
    """Per date from as_of - 7 on: org-day rows, distinct companies/warehouses, missing sides."""
    since = as_date(as_of) - dt.timedelta(days=7)
    keys = _org_day_flags(ledger, since)
    return (
        keys.groupBy("target_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_records"),
            F.count_distinct("company_id").cast("long").alias("unique_companies"),
            F.count_distinct("warehouse_base_id").cast("long").alias("unique_warehouses"),
            F.sum(1 - F.col("has_sales")).cast("long").alias("null_sales"),
            F.sum(1 - F.col("has_cost")).cast("long").alias("null_costs"),
        )
        .orderBy(F.col("target_date").desc())
    )


def approx_daily_quality(ledger: Ledger, as_of, rsd: float = 0.01) -> DataFrame:
    """daily_quality with distinct counts from HyperLogLog++ sketches (relative error ``rsd``).

    The org-day key set is still de-duplicated exactly (its counts are sums of flags);
    the per-date distinct companies and warehouses come from sketches merged map-side,
    so no per-date distinct set is ever materialised.
    """
    since = as_date(as_of) - dt.timedelta(days=7)
    keys = _org_day_flags(ledger, since)
    return (
        keys.groupBy("target_date")
        .agg(
            F.count(F.lit(1)).cast("double").alias("total_records"),
            F.approx_count_distinct("company_id", rsd).cast("double").alias("unique_companies"),
            F.approx_count_distinct("warehouse_base_id", rsd).cast("double").alias("unique_warehouses"),
            F.sum(1 - F.col("has_sales")).cast("double").alias("null_sales"),
            F.sum(1 - F.col("has_cost")).cast("double").alias("null_costs"),
        )
        .orderBy(F.col("target_date").desc())
    )


def approx_active_orgs(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Per month: estimated distinct organisations and companies, and header count."""
    h = None
    for sd in (SALES, COST):
        part = ledger.headers(sd).select("company_id", "warehouse_base_id", "target_date")
        h = part if h is None else h.unionByName(part)
    return (
        h.groupBy(F.trunc("target_date", "month").alias("month"))
        .agg(
            F.approx_count_distinct(F.struct("company_id", "warehouse_base_id"), rsd).cast("double").alias("active_orgs"),
            F.approx_count_distinct("company_id", rsd).cast("double").alias("active_companies"),
            F.count(F.lit(1)).cast("double").alias("headers"),
        )
        .orderBy("month")
    )


def ledger_profile(ledger: Ledger, as_of) -> DataFrame:
    """One-row health profile: table sizes, recent headers, sales date span, organisations.

    Each figure is a scalar subquery over one table, so each table is scanned once for
    its own figures and nothing is joined.
    """
    since = as_date(as_of) - dt.timedelta(days=30)
    spark = ledger.companies.sparkSession

    def recent(sd):
        return ledger.headers(sd).where(F.col("target_date") >= F.lit(since)).agg(F.count(F.lit(1))).scalar()

    def size(name):
        return ledger[name].agg(F.count(F.lit(1))).scalar()

    sales = ledger.headers(SALES)
    span = sales.agg(F.struct(F.min("target_date").alias("lo"), F.max("target_date").alias("hi"))).scalar()
    orgs = sales.select("company_id", "warehouse_base_id").distinct().agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        recent(SALES).cast("long").alias("sales_reports_30d"),
        recent(COST).cast("long").alias("cost_reports_30d"),
        size(SALES.headers).cast("long").alias("sales_reports"),
        size(COST.headers).cast("long").alias("cost_reports"),
        size(SALES.items).cast("long").alias("sales_items"),
        size(COST.items).cast("long").alias("cost_items"),
        size("companies").cast("long").alias("companies"),
        size("warehouse_bases").cast("long").alias("warehouses"),
        span["lo"].alias("min_sales_date"),
        span["hi"].alias("max_sales_date"),
        orgs.cast("long").alias("sales_org_count"),
    )


def rule_violations(ledger: Ledger, as_of) -> DataFrame:
    """Future dates, negative amounts and amounts differing from quantity x price."""
    day = as_date(as_of)
    out = None
    for sd in (SALES, COST):
        f = ledger.headers(sd).where(F.col("target_date") > F.lit(day)).select(
            F.lit(sd.headers).alias("table_name"), F.col("id").alias("row_id"), F.lit("future_date").alias("rule")
        )
        items = distinct_items(ledger, sd, ["quantity", "price", "amount"])
        neg = items.where(F.col("amount") < 0).select(
            F.lit(sd.items).alias("table_name"), F.col("item_id").alias("row_id"), F.lit("negative_amount").alias("rule")
        )
        mismatch = items.where(F.col("amount") != F.col("quantity") * F.col("price")).select(
            F.lit(sd.items).alias("table_name"), F.col("item_id").alias("row_id"), F.lit("amount_mismatch").alias("rule")
        )
        part = f.unionByName(neg).unionByName(mismatch)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def grade(value: F.Column, warning: float, error: float) -> F.Column:
    return (
        F.when(value.isNull(), F.lit("ok"))
        .when(value >= F.lit(error), F.lit("error"))
        .when(value >= F.lit(warning), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def quality_grades(ledger: Ledger, now: dt.datetime, as_of, days: int = 30) -> DataFrame:
    """Four graded metrics: entry lag, gap-filled share, outlier share, duplicate-key share."""
    from arari.functions.money import ratio
    from arari.plans.trends import trend_run

    spark = ledger.companies.sparkSession
    latest = None
    for sd in (SALES, COST):
        m = ledger.headers(sd).agg(F.max("created_at").alias("t"))
        latest = m if latest is None else latest.unionByName(m)
    latest_at = latest.agg(F.max("t")).scalar()
    # From its text, ``now`` is a wall-clock time like the stored ones, whatever the time zone of the driver.
    now_at = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    lag_hours = (F.unix_micros(now_at.cast("timestamp")) - F.unix_micros(latest_at.cast("timestamp"))) / F.lit(3.6e9)

    series = trend_run(ledger, as_of, days).series
    filled = series.agg(F.struct(F.sum(F.col("filled").cast("long")).alias("f"), F.count(F.lit(1)).alias("n"))).scalar()

    outliers = outlier_items(ledger).agg(F.count(F.lit(1))).scalar()
    item_count = None
    for sd in (SALES, COST):
        c = ledger.items(sd).select("id").distinct().agg(F.count(F.lit(1)).alias("n"))
        item_count = c if item_count is None else item_count.unionByName(c)
    items_total = item_count.agg(F.sum("n")).scalar()

    dup = None
    for sd in (SALES, COST):
        g = ledger.headers(sd).groupBy(*KEY, sd.title_col).agg(F.count(F.lit(1)).alias("n"))
        d = g.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("d"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        )
        dup = d if dup is None else dup.unionByName(d)
    dups = dup.agg(F.struct(F.sum("d").alias("d"), F.sum("n").alias("n"))).scalar()

    metrics = [
        ("lag", lag_hours.cast("double"), 2.0, 6.0),
        ("missing", ratio(filled["f"], filled["n"]) * 100, 5.0, 10.0),
        ("outliers", ratio(outliers, items_total) * 100, 1.0, 5.0),
        ("duplicates", ratio(dups["d"], dups["n"]) * 100, 0.1, 1.0),
    ]
    rows = [
        spark.range(1).select(F.lit(name).alias("metric"), value.alias("value"), grade(value, w, e).alias("grade"))
        for name, value, w, e in metrics
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out



def entry_lag(ledger: Ledger, start, end) -> DataFrame:
    """Per side and report date: headers, late headers and entry lag in days.

    The lag of a header is the number of days from its ``target_date`` to the date of
    its ``created_at`` stamp; a header is late when it was entered more than one day
    after its date. Monitors how complete recent days are.
    """
    from arari.functions.dates import check_range, in_range

    s, e = check_range(start, end)
    out = None
    for sd in (SALES, COST):
        h = ledger.headers(sd).where(in_range("target_date", s, e))
        lag = F.datediff(F.to_date("created_at"), F.col("target_date"))
        g = h.groupBy("target_date").agg(
            F.count(F.lit(1)).cast("long").alias("headers"),
            F.sum((lag > 1).cast("long")).cast("long").alias("late_headers"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).cast("int").alias("max_lag_days"),
        ).select(F.lit(sd.name).alias("side"), "*")
        out = g if out is None else out.unionByName(g)
    return out.orderBy("side", "target_date")
