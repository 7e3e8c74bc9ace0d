"""Runnable jobs: one function per report or check, each taking (spark, ledger folder).

Each job opens the ledger folder with declared schemas and runs one report, check or
change with its standard parameters (below). Jobs that write put their output in a
fresh folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

Standard parameters:

* reporting range: the ledger's business span, 2022-01-01 through 2024-12-31;
* as-of day: 2024-12-31; trend window: the last 365 days; alert window: 7 days;
* title: ``shipment``; organisation for nested listings: company 1 at warehouse 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.functions.dates import last_days
from arari.operators import compare, dims, layout, lines, lookup, maintain, quality, totals, upkeep
from arari.plans import analysis, exports, forecast, reports, statements, trends
from arari.session import new_run_dir, shared_dir
from arari.sources import snapshot
from arari.sources.ledger import COST, SALES, read_ledger, read_table, table_path
from arari.sources.schema import AMOUNT_SUM, USER_DAILY_REPORTS

START = dt.date(2022, 1, 1)
END = dt.date(2024, 12, 31)
AS_OF = dt.date(2024, 12, 31)
TREND_DAYS = 365
ALERT_DAYS = 7
QUALITY_AS_OF = dt.date(2024, 12, 24)
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
TITLE = "shipment"
ORG_COMPANY = 1
ORG_WAREHOUSE = 1
NEST_START = dt.date(2023, 1, 1)
NEST_END = dt.date(2023, 12, 31)
CHANGE_START = dt.date(2024, 12, 1)
CHANGE_END = dt.date(2024, 12, 31)
SEED_END = dt.date(2026, 1, 7)
SEED = 42
USER_START = dt.date(2023, 3, 1)
USER_END = dt.date(2023, 5, 31)
LOOKUP_COLUMN = "icol"
PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
BASE_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
GAP_DAYS = 7
SUMMARY_RUN = dt.datetime(2024, 7, 1)
OPEN_DAYS = 10
AMOUNT_LIMIT = 100_000


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back, so that everything made from it agrees."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# ------------------------------------------------------------------ reports


def org_day_report(spark: SparkSession, path: str) -> DataFrame:
    """Flagship: profit per company, warehouse and day over the reporting range."""
    return reports.org_day_report(read_ledger(spark, path), START, END)


def org_month_report(spark: SparkSession, path: str) -> DataFrame:
    """Monthly profit per organisation over the reporting range."""
    return reports.org_month_report(read_ledger(spark, path), START, END)


def month_to_date_report(spark: SparkSession, path: str) -> DataFrame:
    """Org-day profit for the month so far, from the first of the as-of month through the as-of day."""
    return reports.month_to_date_report(read_ledger(spark, path), AS_OF)


def org_day_fanout(spark: SparkSession, path: str) -> DataFrame:
    """Org-day totals as the old date-blind cost join produced them, for reconciling old reports."""
    return reports.org_day_fanout(read_ledger(spark, path), START, END)


def period_report(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales, cost, profit and margin for every calendar day of the reporting range."""
    return reports.period_run(read_ledger(spark, path), START, END).daily


def period_totals(spark: SparkSession, path: str) -> DataFrame:
    """Totals of the period report, with the margin recomputed from the totals."""
    return reports.period_run(read_ledger(spark, path), START, END).totals


def period_digest(spark: SparkSession, path: str) -> DataFrame:
    """One-row period message (scope labels, totals, latest ten days), also written as a JSON document."""
    digest = reports.period_run(read_ledger(spark, path), START, END).digest
    return exports.deliver_document(digest, new_run_dir(spark, "period_digest"))


def latest_days(spark: SparkSession, path: str) -> DataFrame:
    """The last ten calendar days of the period report, oldest first."""
    return reports.latest_days(reports.period_run(read_ledger(spark, path), START, END).daily, 10)


def title_report(spark: SparkSession, path: str) -> DataFrame:
    """Amounts and quantities per day and organisation for the shipment title, over all dates; prints their summary."""
    rows = _kept(reports.title_report(read_ledger(spark, path), TITLE), new_run_dir(spark, "title_report"))
    if rows.isEmpty():
        print(f"No reports with the title {TITLE!r}.")
    else:
        reports.title_summary(rows).show(truncate=False)
    return reports.order_report(rows, "date_desc_names")


def title_summary(spark: SparkSession, path: str) -> DataFrame:
    """Totals, distinct-date count, margin and per-day averages of the shipment title report."""
    return reports.title_summary(reports.title_report(read_ledger(spark, path), TITLE))


def company_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per-company totals of the org-day report plus one grand-total row."""
    return reports.company_summary(reports.org_day_rows(read_ledger(spark, path), START, END))


def org_day_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Write the org-day report as one named CSV file, print company totals and return the file's lines as fields."""
    out = new_run_dir(spark, "org_day_csv_export")
    rows = exports.org_day_csv_export(read_ledger(spark, path), out, START, END).rows
    amounts = {c: F.col(c).cast(AMOUNT_SUM) for c in ("sales_amount", "cost_amount", "profit_amount")}
    ids = {"company_id": F.col("company_id").cast("long")}
    reports.company_summary(rows.withColumns(amounts | ids)).show(truncate=False)
    return rows


def masked_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Write the masked org-day report as one CSV file for sharing outside production."""
    out = new_run_dir(spark, "masked_csv_export")
    return exports.masked_csv_export(read_ledger(spark, path), START, END, out).rows


def mask_report(spark: SparkSession, path: str) -> DataFrame:
    """Org-day report with names replaced by ids and amounts rounded to thousands."""
    return exports.mask_report(reports.org_day_report(read_ledger(spark, path), START, END))


def to_json_rows(spark: SparkSession, path: str) -> DataFrame:
    """Each org-day row serialised as one JSON object, for other systems."""
    return exports.to_json_rows(reports.org_day_report(read_ledger(spark, path), START, END))


def format_period_style(spark: SparkSession, path: str) -> DataFrame:
    """Display text of the period report: truncated yen, two-decimal margins."""
    return exports.period_style(reports.period_run(read_ledger(spark, path), START, END).daily)


def format_shipment_style(spark: SparkSession, path: str) -> DataFrame:
    """Display text of the title report: rounded yen, one-decimal margin or N/A, short names."""
    return exports.shipment_style(reports.title_report(read_ledger(spark, path), TITLE))


def format_digest_style(spark: SparkSession, path: str) -> DataFrame:
    """Display text of the trend statistics: labels, yen amounts with the yen sign, month/day dates."""
    return exports.digest_style(trends.trend_run(read_ledger(spark, path), AS_OF, TREND_DAYS).stats)


# ------------------------------------------------------------------ analysis


def title_mix(spark: SparkSession, path: str) -> DataFrame:
    """Each title's share of an organisation's monthly sales and cost, to see which services drive profit."""
    return analysis.title_mix(read_ledger(spark, path))


def unbilled_work(spark: SparkSession, path: str) -> DataFrame:
    """Titles with cost in a month without any sales report for the same title: work that may not have been billed."""
    return analysis.unbilled_work(read_ledger(spark, path))


def profit_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Volume and price effects on each organisation's profit, 2024 against 2023, per title."""
    return analysis.profit_drivers(read_ledger(spark, path), *PERIOD, *BASE_PERIOD)


def profit_cube(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard table: figures of every combination of month, company, warehouse and title, with all subtotals."""
    return analysis.profit_cube(read_ledger(spark, path))


def price_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Unit prices of 2024 beside the median of all companies at the same warehouse, to find prices to renegotiate."""
    return analysis.price_comparison(read_ledger(spark, path), *PERIOD)


def reporting_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Stretches of a week or more without any report of an organisation that had begun to report."""
    return analysis.reporting_gaps(read_ledger(spark, path), START, END, GAP_DAYS)


def monthly_statements(spark: SparkSession, path: str) -> DataFrame:
    """Monthly billing statements, written as JSON documents beside the headers that can't be billed."""
    found = statements.monthly_statements(read_ledger(spark, path))
    found.write(new_run_dir(spark, "monthly_statements"))
    return found.billed


def duplicate_companies(spark: SparkSession, path: str) -> DataFrame:
    """Companies that were probably registered twice, with what was reported under each."""
    return compare.duplicate_companies(read_ledger(spark, path))


# ------------------------------------------------------------------ trends


def _run(spark: SparkSession, path: str, days: int = TREND_DAYS) -> trends.TrendRun:
    return trends.trend_run(read_ledger(spark, path), AS_OF, days)


def profit_trends(spark: SparkSession, path: str) -> DataFrame:
    """Gap-filled daily profit series of every active organisation over the trend window.

    Statistics per organisation and over all, and the digest, are written from the same run.
    """
    out = new_run_dir(spark, "profit_trends")
    ledger, (start, end) = read_ledger(spark, path), last_days(AS_OF, TREND_DAYS)
    rows = _kept(reports.org_day_rows(ledger, start, end), f"{out}/org_days")
    run = trends.trend_run(ledger, AS_OF, TREND_DAYS, rows)
    if rows.isEmpty():
        print(f"No reports from {run.start} to {run.end}.")
        return run.trends
    run.stats.write.parquet(f"{out}/series_stats")
    run.overall.write.parquet(f"{out}/overall_stats")
    exports.deliver_document(run.digest(), f"{out}/trend_digest")
    return run.trends


def series_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per-organisation maximum, minimum, total and mean profit of the trend series."""
    return _run(spark, path).stats


def overall_stats(spark: SparkSession, path: str) -> DataFrame:
    """Statistics across organisations of the trend window, with best and worst organisation-days."""
    return _run(spark, path).overall


def collect_series(spark: SparkSession, path: str) -> DataFrame:
    """One row per organisation with its ordered profit points and statistics."""
    return _run(spark, path).collected()


def top_orgs(spark: SparkSession, path: str) -> DataFrame:
    """The three organisations with the highest total profit over the trend window."""
    return _run(spark, path).top(3)


def trend_digest(spark: SparkSession, path: str) -> DataFrame:
    """One-row trend message (overall statistics, top three organisations), also written as a JSON document."""
    return exports.deliver_document(_run(spark, path).digest(), new_run_dir(spark, "trend_digest"))


def scale_series(spark: SparkSession, path: str) -> DataFrame:
    """Chart coordinates (sign, bounds, grid position) of every trend point."""
    return _run(spark, path).scaled()


def profit_share(spark: SparkSession, path: str) -> DataFrame:
    """Each organisation's share of the total profit of the trend window."""
    return _run(spark, path).share()


def alert_levels(spark: SparkSession, path: str) -> DataFrame:
    """Profit alert level per organisation and overall over the last seven days."""
    return _run(spark, path, ALERT_DAYS).alerts()


def period_change(spark: SparkSession, path: str) -> DataFrame:
    """Week-over-week change of mean organisation-day profit, classified."""
    return trends.period_change(read_ledger(spark, path), AS_OF)


def weekly_alert(spark: SparkSession, path: str) -> DataFrame:
    """Weekly check (week-over-week change, overall alert level) as one row, also written as a JSON document."""
    return exports.deliver_document(trends.weekly_alert(read_ledger(spark, path), AS_OF), new_run_dir(spark, "weekly_alert"))


def profit_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales and profit forecasts for the 30 days after the as-of day, per organisation."""
    return forecast.profit_forecast(read_ledger(spark, path), AS_OF)


def profit_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Organisation-days whose profit is far from the organisation's previous 30 days."""
    return forecast.profit_anomalies(read_ledger(spark, path), START, END)


# ------------------------------------------------------------------ ledger operators


def list_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Companies by id, with codes and names unchanged."""
    return dims.list_dimension(read_ledger(spark, path), "companies")


def org_grid(spark: SparkSession, path: str) -> DataFrame:
    """Every company and warehouse pair with names."""
    return dims.org_grid(read_ledger(spark, path))


def ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    """Sales headers with their lines, one row per line; headers without lines kept."""
    return lines.ledger_lines(read_ledger(spark, path), SALES, keep_empty=True)


def nest_items(spark: SparkSession, path: str) -> DataFrame:
    """Company 1's headers at warehouse 1 in 2023, each with its lines as an ordered array."""
    return lines.nest_items(read_ledger(spark, path), SALES, ORG_COMPANY, ORG_WAREHOUSE, NEST_START, NEST_END)


def nest_item_pages(spark: SparkSession, path: str) -> DataFrame:
    """The same headers with their lines in pages of bounded size, for headers with very many lines."""
    return lines.nest_item_pages(read_ledger(spark, path), SALES, ORG_COMPANY, ORG_WAREHOUSE, NEST_START, NEST_END)


def report_totals(spark: SparkSession, path: str) -> DataFrame:
    """Total line amount and line count of every sales header."""
    return lines.report_totals(read_ledger(spark, path), SALES)


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Sales per date over the reporting range."""
    return totals.daily_totals(read_ledger(spark, path), SALES, START, END)


def org_day_totals(spark: SparkSession, path: str) -> DataFrame:
    """Sales amount and quantity per company, warehouse and day."""
    return totals.org_day_totals(read_ledger(spark, path), SALES, None)


def active_keys(spark: SparkSession, path: str) -> DataFrame:
    """Every company, warehouse and day with a header on either side."""
    return totals.active_keys(read_ledger(spark, path), None)


# ------------------------------------------------------------------ lookups


def _sample(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, name)


def lookup_rows(spark: SparkSession, path: str) -> DataFrame:
    """Sample rows whose icol equals a key from 1 to 9,999; keys without a row are written to a table of their own."""
    hits, missing = lookup.lookup_rows(_sample(spark, path, "sample_rows"), LOOKUP_COLUMN, lookup.key_range(spark))
    missing.write.parquet(f"{new_run_dir(spark, 'lookup_rows')}/unmatched")
    return hits


def lookup_join(spark: SparkSession, path: str) -> DataFrame:
    """For keys 1 to 9,999, matching sample-table pairs on icol, as right-side rows; keys without a pair are written apart."""
    pairs, missing = lookup.lookup_join(
        _sample(spark, path, "sample_rows"), _sample(spark, path, "sample_matches"), LOOKUP_COLUMN, lookup.key_range(spark)
    )
    missing.write.parquet(f"{new_run_dir(spark, 'lookup_join')}/unmatched")
    return pairs


def lookup_matches(spark: SparkSession, path: str) -> DataFrame:
    """For keys 1 to 9,999, each matching right-side sample row once, with the number of left rows that it meets."""
    return lookup.lookup_matches(
        _sample(spark, path, "sample_rows"), _sample(spark, path, "sample_matches"), LOOKUP_COLUMN, lookup.key_range(spark)
    )[0]


def remap_values(spark: SparkSession, path: str) -> DataFrame:
    """Sample rows with icol shifted by 100,000 for values 1 to 99,999, written as a new copy."""
    rows = _sample(spark, path, "sample_rows")
    out = lookup.remap_values(rows, LOOKUP_COLUMN, lookup.shift_mapping(spark, LOOKUP_COLUMN))
    target = new_run_dir(spark, "remap_values")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ quality


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Header natural keys held by more than one header, per side."""
    return quality.duplicate_keys(read_ledger(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose foreign key points to no row, for all eight ledger references."""
    return quality.orphan_rows(read_ledger(spark, path))


def conform_rows(spark: SparkSession, path: str) -> DataFrame:
    """Header and line rows breaking the null and length rules, with reasons; conforming rows are written apart."""
    ledger, out = read_ledger(spark, path), new_run_dir(spark, "conform_rows")
    for table in quality.CONFORM_TABLES:
        quality.conform_split(ledger, table, NOW)[0].write.parquet(f"{out}/{table}")
    return quality.conform_rows(ledger, NOW)


def ledger_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Counts of primary-key, code, natural-key and foreign-key violations (22 checks)."""
    return quality.integrity_report(read_ledger(spark, path))


def loss_checks(spark: SparkSession, path: str) -> DataFrame:
    """Org-days of the reporting range with negative sales, negative cost or a loss."""
    return quality.loss_checks(reports.org_day_report(read_ledger(spark, path), START, END))


def daily_quality(spark: SparkSession, path: str) -> DataFrame:
    """Per-date counts of org-day rows, companies, warehouses and missing sides from a week back."""
    return quality.daily_quality(read_ledger(spark, path), QUALITY_AS_OF)


def approx_daily_quality(spark: SparkSession, path: str) -> DataFrame:
    """The daily quality counts with distinct counts from sketches."""
    return quality.approx_daily_quality(read_ledger(spark, path), QUALITY_AS_OF)


def approx_active_orgs(spark: SparkSession, path: str) -> DataFrame:
    """Estimated active organisations and companies, and header counts, per month."""
    return quality.approx_active_orgs(read_ledger(spark, path))


def outlier_items(spark: SparkSession, path: str) -> DataFrame:
    """Lines of both sides with an amount above 1,000,000 or below zero."""
    return quality.outlier_items(read_ledger(spark, path), 1_000_000)


def clamp_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Line amounts capped at 100,000 and floored at zero, published as corrected item tables."""
    ledger = read_ledger(spark, path)
    root = new_run_dir(spark, "clamp_amounts")
    maintain.write_corrected_items(
        ledger, path, root, lambda now: {sd.items: quality.clamp_items(now, sd, AMOUNT_LIMIT) for sd in (SALES, COST)}
    )
    return quality.clamp_amounts(ledger, AMOUNT_LIMIT)


def ledger_profile(spark: SparkSession, path: str) -> DataFrame:
    """One-row health profile: table sizes, recent headers, date span, organisations."""
    return quality.ledger_profile(read_ledger(spark, path), AS_OF)


def entry_lag(spark: SparkSession, path: str) -> DataFrame:
    """Late entry of headers per side and day over the reporting range."""
    return quality.entry_lag(read_ledger(spark, path), START, END)


def rule_violations(spark: SparkSession, path: str) -> DataFrame:
    """Future dates, negative amounts and amounts differing from quantity times price."""
    return quality.rule_violations(read_ledger(spark, path), AS_OF)


def quality_grades(spark: SparkSession, path: str) -> DataFrame:
    """Lag, gap, outlier and duplicate metrics graded ok, warning or error."""
    return quality.quality_grades(read_ledger(spark, path), NOW, AS_OF, 30)


# ------------------------------------------------------------------ changes and layouts


def delete_with_children(spark: SparkSession, path: str) -> DataFrame:
    """Delete December 2024 sales headers with their lines, as one published change."""
    root = new_run_dir(spark, "delete_with_children")
    return maintain.delete_with_children(read_ledger(spark, path), path, root, CHANGE_START, CHANGE_END)


def append_reports(spark: SparkSession, path: str) -> DataFrame:
    """Re-append December 2024 sales lines as new headers and lines, as one published change."""
    root = new_run_dir(spark, "append_reports")
    return maintain.append_reports(read_ledger(spark, path), path, root, CHANGE_START, CHANGE_END)


def seed_week(spark: SparkSession, path: str) -> DataFrame:
    """Generate and append a week of sales and cost reports for every company, warehouse and title."""
    root = new_run_dir(spark, "seed_week")
    return maintain.seed_week(read_ledger(spark, path), path, root, SEED_END, SEED)


def merge_double_entries(spark: SparkSession, path: str) -> DataFrame:
    """Keep one header per company, warehouse, day and title, and move the others' lines to it."""
    return maintain.merge_double_entries(read_ledger(spark, path), path, new_run_dir(spark, "merge_double_entries"))


def compare_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Every row that the repair of double entries and the clamping of amounts change in the ledger."""
    ledger, root = read_ledger(spark, path), new_run_dir(spark, "compare_snapshots")
    maintain.merge_double_entries(ledger, path, root)
    maintain.write_corrected_items(
        ledger, path, root, lambda now: {sd.items: quality.clamp_items(now, sd, AMOUNT_LIMIT) for sd in (SALES, COST)})
    return compare.compare_snapshots(ledger, snapshot.read_current(spark, root))


def refresh_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Store the daily summary as known in mid-2024, bring it up to date, and list what changed."""
    ledger, root = read_ledger(spark, path), new_run_dir(spark, "daily_summary")
    upkeep.write_daily_summary(upkeep.known_at(ledger, SUMMARY_RUN), root)
    return upkeep.refresh_daily_summary(ledger, root, SUMMARY_RUN)


def monthly_close(spark: SparkSession, path: str) -> DataFrame:
    """Monthly books that stay fixed ten days after a month's end; later entries are corrections of an open month."""
    return upkeep.close_months(read_ledger(spark, path), new_run_dir(spark, "monthly_books"), OPEN_DAYS)


def items_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Write both item tables by the month of their report, so that a date range reads its months only."""
    return layout.items_by_month(read_ledger(spark, path), new_run_dir(spark, "items_by_month"))


def retention_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Header counts per retention tier, with headers and lines laid out by tier."""
    out = new_run_dir(spark, "retention_tiers")
    return maintain.retention_tiers(read_ledger(spark, path), AS_OF, out)


def _user_layout(spark: SparkSession, path: str) -> str:
    """Where the path of the last partitioned copy of the folder's per-user facts, as they are now, is noted."""
    state = snapshot.fingerprint(spark, table_path(path, "user_daily_reports"))
    return f"{shared_dir(spark)}/arari/user_layouts/{maintain.version_name('users', path, state)}"


def partition_user_reports(spark: SparkSession, path: str) -> DataFrame:
    """Write per-user daily facts in monthly range partitions and report each partition."""
    out = new_run_dir(spark, "partition_user_reports")
    maintain.write_range_partitioned(read_table(spark, path, "user_daily_reports"), out)
    snapshot.write_text(spark, _user_layout(spark, path), out)
    return maintain.partition_report(spark, out)


def read_user_period(spark: SparkSession, path: str) -> DataFrame:
    """Per-user facts of March to May 2023, read from the range-partitioned copy.

    The copy is written only if there is none of the facts as they are now.
    """
    noted = _user_layout(spark, path)
    if not snapshot.exists(spark, noted):
        partition_user_reports(spark, path)
    return maintain.read_period(spark, snapshot.read_text(spark, noted), USER_START, USER_END, USER_DAILY_REPORTS)


def ingest_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Load the ledger into a clean published snapshot, quarantining rule-breaking rows."""
    from arari.sources import ingest

    return ingest.ingest_ledger(spark, path, new_run_dir(spark, "ingest_ledger")).counts


# ------------------------------------------------------------------ streams


def stream_ingest_items(spark: SparkSession, path: str) -> DataFrame:
    """Ingest both line tables as streams with quarantine and re-delivery removal."""
    from arari.streaming import items

    return items.ingest_item_streams(spark, path, new_run_dir(spark, "stream_ingest_items")).counts()


def stream_org_day_profit(spark: SparkSession, path: str) -> DataFrame:
    """Org-day profit kept current while headers and lines stream in, in any order."""
    from arari.streaming import profit

    return profit.run_org_day_stream(spark, path, new_run_dir(spark, "stream_org_day_profit")).current()


def stream_alert_levels(spark: SparkSession, path: str) -> DataFrame:
    """Alert levels re-evaluated as ledger rows stream in."""
    from arari.streaming import profit

    run = profit.run_org_day_stream(spark, path, new_run_dir(spark, "stream_alert_levels"), alerts=(AS_OF, ALERT_DAYS))
    return run.alerts()

