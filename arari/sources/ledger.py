"""Typed access to the ledger: the four dimensions and the two header/item sides.

A ledger lives in one folder holding ``<table>.parquet`` (a file or a folder of part
files) per table. Every read declares its schema, so Catalyst can push filters and
column pruning straight into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.sources.schema import LEDGER_TABLES, SCHEMAS


@dataclass(frozen=True)
class Side:
    """Names that differ between the sales and the cost side of the ledger."""

    name: str
    headers: str
    items: str
    titles: str
    title_col: str
    header_fk: str
    price_col: str
    amount_col: str


SALES = Side(
    "sales",
    "sales_daily_reports",
    "sales_daily_report_items",
    "sales_account_titles",
    "sales_account_title_id",
    "sales_daily_report_id",
    "price",
    "amount",
)
COST = Side(
    "cost",
    "cost_daily_reports",
    "cost_daily_report_items",
    "cost_account_titles",
    "cost_account_title_id",
    "cost_daily_report_id",
    "cost_price",
    "cost_amount",
)
SIDES = {"sales": SALES, "cost": COST}

ORG = ["company_id", "warehouse_base_id"]
KEY = ["company_id", "warehouse_base_id", "target_date"]


def side(name: str | Side) -> Side:
    if isinstance(name, Side):
        return name
    try:
        return SIDES[name]
    except KeyError:
        raise ValueError(f"side must be 'sales' or 'cost', not {name!r}") from None


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a ledger folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Ledger:
    """The eight ledger tables as lazily read DataFrames."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def companies(self) -> DataFrame:
        return self.tables["companies"]

    @property
    def warehouses(self) -> DataFrame:
        return self.tables["warehouse_bases"]

    def headers(self, s: str | Side) -> DataFrame:
        return self.tables[side(s).headers]

    def items(self, s: str | Side) -> DataFrame:
        return self.tables[side(s).items]

    def titles(self, s: str | Side) -> DataFrame:
        return self.tables[side(s).titles]

    def replace(self, **tables: DataFrame) -> Ledger:
        return Ledger({**self.tables, **tables})


def read_ledger(spark: SparkSession, root: str) -> Ledger:
    """Open the eight ledger tables of ``root`` with declared schemas."""
    return Ledger({name: read_table(spark, root, name) for name in LEDGER_TABLES})


def unified_headers(ledger: Ledger, s: str | Side) -> DataFrame:
    """Headers of one side with the title column renamed to ``title_id``."""
    sd = side(s)
    return ledger.headers(sd).select(
        F.col("id").alias("header_id"),
        *KEY,
        F.col(sd.title_col).alias("title_id"),
    )


def unified_items(ledger: Ledger, s: str | Side) -> DataFrame:
    """Items of one side with both sides' column names made equal."""
    sd = side(s)
    return ledger.items(sd).select(
        F.col("id").alias("item_id"),
        F.col(sd.header_fk).alias("header_id"),
        "size",
        "quantity",
        F.col(sd.price_col).alias("price"),
        F.col(sd.amount_col).alias("amount"),
    )


def read_ledger_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 8) -> Ledger:
    """Read the eight ledger tables from a database over JDBC, cast to the declared schemas.

    Each table is split into ``partitions`` parallel reads on ranges of its ``id``; the
    id bounds come from one aggregate query that the database answers. The JDBC driver
    named in ``properties`` must be on Spark's class path.
    """
    tables = {}
    for name in LEDGER_TABLES:
        bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds", properties=properties)
        lo, hi = bounds.collect()[0]
        if lo is None:
            df = spark.read.jdbc(url, name, properties=properties)
        else:
            df = spark.read.jdbc(
                url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                numPartitions=partitions, properties=properties,
            )
        tables[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return Ledger(tables)
