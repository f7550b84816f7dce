"""Load metrics for the landed tables and summary statistics for the trusted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.periods import get_date_column, first_day
from tidebook.operators.stacking import union_all
from tidebook.plans.inputs import load, open_catalog
from tidebook.plans.warehouse import LAYERS
from tidebook.silver.events import UNATTRIBUTED_EVENTS
from tidebook.sources.landed import CLIENT_SNAPSHOTS, FLOW_LEDGER, MONTHLY_RETURNS

# Maps each monitored table to its business date column.
_LANDED_DATE_COLUMNS = {
    CLIENT_SNAPSHOTS: "snap_date",
    FLOW_LEDGER: "flow_date",
    MONTHLY_RETURNS: "report_date",
}
_FACT_TABLES = [
    job.table for job in LAYERS["silver"] if not job.table.name.endswith("_dim")
]
# Avoid `date_trunc`: it converts through the session time zone, where daylight saving skips some hours.
_LOAD_HOUR = "make_timestamp_ntz(year(loaded_at), month(loaded_at), day(loaded_at), hour(loaded_at), 0, 0)"


def summarise_load_hours(df: DataFrame, date_col: str) -> DataFrame:
    """Return the row count, client count, date range and duration per load hour, flagging the latest hour."""
    hourly_df = (
        df.where("loaded_at IS NOT NULL")
        .groupBy(F.expr(_LOAD_HOUR).alias("load_hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("client_id").alias("clients"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            (F.max("loaded_at") - F.min("loaded_at")).cast("bigint").alias("seconds"),
        )
    )
    latest_hour = (
        df.agg(F.max("loaded_at").alias("loaded_at")).selectExpr(_LOAD_HOUR).scalar()
    )
    return hourly_df.withColumn("is_latest", F.col("load_hour") == latest_hour)


def summarise_fact(df: DataFrame) -> DataFrame:
    """Return one row with a fact table's size, date range and percentage of rows with no null key columns.

    A month is represented by its first day, and `clients` is null if the table has no `client_id` column.
    """
    date_col = get_date_column(df)
    has_clients = "client_id" in df.columns
    row_date = first_day(date_col) if date_col == "yyyymm" else F.col(date_col)
    key_cols = [
        name for name in ("client_id", "adviser_code", date_col) if name in df.columns
    ]
    pre_aggregated_df = df.groupBy("client_id" if has_clients else date_col).agg(
        F.count("*").alias("row_count"),
        F.min(row_date).alias("first_date"),
        F.max(row_date).alias("last_date"),
        F.expr(f"count_if({' IS NULL OR '.join(key_cols)} IS NULL) AS incomplete_rows"),
    )
    return pre_aggregated_df.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        f"{'count(client_id)' if has_clients else 'bigint(NULL)'} AS clients",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "100 - 100 * sum(incomplete_rows) / sum(row_count) AS complete_pct",
    )


def load_monitoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly load metrics for the large landed tables."""
    catalog = open_catalog(spark, data_dir, out_dir)
    return union_all(
        summarise_load_hours(catalog[table], date_col).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, date_col in _LANDED_DATE_COLUMNS.items()
    )


def fact_table_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the row count, client count, date range and completeness of each trusted fact table."""
    return union_all(
        summarise_fact(df).select(F.lit(table.name).alias("table_name"), "*")
        for table, df in zip(
            _FACT_TABLES, load(spark, data_dir, out_dir, *_FACT_TABLES)
        )
    )


def unattributed_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise, by code and kind, the account events excluded from reports because their adviser code is unassigned."""
    return open_catalog(spark, data_dir, out_dir).build(UNATTRIBUTED_EVENTS)
