"""Daily client wealth fact table and daily client profile history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import (
    WEALTH_TYPE,
    label_by_threshold,
    zero_if_null,
    safe_divide,
)
from tidebook.functions.periods import completed_years, yyyymm
from tidebook.plans.catalog import Table
from tidebook.plans.rebuild import DrivingInput, Rebuild
from tidebook.plans.tallies import IncrementalAggregate, aggregate_row_count
from tidebook.silver.clients import (
    CNPJ_LENGTH,
    CURRENT_REGISTER,
    deduplicate_daily_snapshots,
    normalise_tax_id,
)
from tidebook.sources.landed import CLIENT_SNAPSHOTS, HOLDINGS

# Date of the first extract. Clients in that extract joined earlier, so their tenure starts at their sign-up date.
HISTORY_START = date(2023, 8, 9)
AGE_BANDS = (
    (18, "18-25"),
    (26, "26-35"),
    (36, "36-45"),
    (46, "46-55"),
    (56, "56-65"),
    (66, "Acima de 65"),
)


def build_external_wealth(holdings: DataFrame) -> DataFrame:
    """Sum each client's gross value held at other institutions across all statements."""
    external_holdings = holdings.where("custody = 'external' AND client_id IS NOT NULL")
    return external_holdings.groupBy("client_id").agg(
        F.sum("gross_value").cast(WEALTH_TYPE).alias("external_wealth")
    )


def build_wealth_fact(
    snapshots: DataFrame, current_register: DataFrame, external: DataFrame
) -> DataFrame:
    """Build wealth per client and day, with the declared total and the unclipped share-of-wallet percentage."""
    declared_totals = current_register.select("client_id", "declared_total").where(
        "declared_total <> 0"
    )
    sow_pct = F.col("net_wealth") * 100 / F.col("declared_total")
    return (
        deduplicate_daily_snapshots(snapshots, "net_wealth")
        .join(declared_totals, "client_id", "left")
        .withColumn("sow_pct", sow_pct.cast("decimal(20,2)"))
        .join(external, "client_id", "left")
    )


def base_day(history_start: date = HISTORY_START) -> Column:
    """Return a client's tenure start date, derived from the `first_seen` and `last_signup` columns."""
    return F.when(F.col("first_seen") == history_start, F.col("last_signup")).otherwise(
        F.col("first_seen")
    )


def _with_tenure_start_date(
    snapshots: DataFrame, history_start: date, spans: DataFrame | None
) -> DataFrame:
    """Deduplicate snapshots to one per client and day, and add the tenure start date as `base_day`."""
    profile_fields = F.struct(
        "adviser_code", "net_wealth", "declared_wealth", "is_active", "birth_date"
    )
    daily_snapshots = snapshots.groupBy("client_id", "snap_date").agg(
        F.min(profile_fields).alias("shown"), F.max("signup_date").alias("signup_date")
    )
    if spans is None:
        client_window = Window.partitionBy("client_id")
        span_columns = {
            "first_seen": F.min("snap_date").over(client_window),
            "last_signup": F.max("signup_date").over(client_window),
        }
        with_spans = daily_snapshots.withColumns(span_columns)
    else:
        with_spans = daily_snapshots.join(spans, "client_id")
    return with_spans.select(
        "client_id", "snap_date", "shown.*", base_day(history_start).alias("base_day")
    )


def build_profile_history(
    snapshots: DataFrame,
    current_register: DataFrame,
    external: DataFrame,
    history_start: date = HISTORY_START,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Build each client's daily profile: share of wallet, fee model, status, age band, cohort and tenure.

    If `spans` supplies each client's `first_seen` and `last_signup`, `snapshots` need not cover the full history.
    """
    is_company = (
        F.col("tax_id").contains("/") | normalise_tax_id(CNPJ_LENGTH).isNotNull()
    )
    client_attributes = current_register.select(
        "client_id",
        "suitability",
        (F.lower("fee_based") == "ativo").alias("pays_fee"),
        F.when(is_company, F.col("segment")).alias("company_segment"),
    )
    clipped_share = F.least(
        F.greatest(
            safe_divide(zero_if_null("net_wealth"), "declared_wealth"), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    return (
        _with_tenure_start_date(snapshots, history_start, spans)
        .join(client_attributes, "client_id", "left")
        .join(external, "client_id", "left")
        .withColumn("age", completed_years("birth_date", "snap_date"))
        .select(
            "client_id",
            "snap_date",
            "adviser_code",
            "net_wealth",
            "declared_wealth",
            zero_if_null("external_wealth").alias("external_wealth"),
            F.when(F.col("declared_wealth") > 0, clipped_share).alias("sow_fraction"),
            F.when(F.col("pays_fee"), "Fee Based")
            .otherwise("Commission Based")
            .alias("fee_model"),
            "suitability",
            "company_segment",
            F.when(F.col("is_active"), "ATIVO").otherwise("INATIVO").alias("status"),
            label_by_threshold("age", "Menor de 18", AGE_BANDS).alias("age_band"),
            yyyymm("base_day").alias("cohort"),
            F.ceil(F.datediff("snap_date", "base_day") / 30)
            .cast("int")
            .alias("months_as_client"),
        )
    )


def summarise_coverage(client_days: DataFrame) -> DataFrame:
    """Return a single row with a daily table's row count, distinct client count and date range."""
    return client_days.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("client_id").alias("clients"),
        F.min("snap_date").alias("first_date"),
        F.max("snap_date").alias("last_date"),
    )


def _summarise_coverage_from_counts(tally: DataFrame) -> DataFrame:
    """Compute the `summarise_coverage` result from pre-aggregated counts with one row per client and one per day."""
    return tally.agg(
        aggregate_row_count().alias("row_count"),
        F.count("client_id").alias("clients"),
        F.min("snap_date").alias("first_date"),
        F.max("snap_date").alias("last_date"),
    )


def _build_job_with_coverage(table: Table, report_name: str) -> Rebuild:
    aggregate = IncrementalAggregate(
        report_name, (("client_id",), ("snap_date",)), _summarise_coverage_from_counts
    )
    coverage = Table(report_name, summarise_coverage, (table,))
    return Rebuild(
        table,
        reports=(coverage,),
        tallies=(aggregate,),
        bulk=DrivingInput(CLIENT_SNAPSHOTS, "client_id"),
    )


EXTERNAL_WEALTH = Table(
    "external_wealth", build_external_wealth, (HOLDINGS,), key=("client_id",)
)
_INPUTS = (CLIENT_SNAPSHOTS, CURRENT_REGISTER, EXTERNAL_WEALTH)
WEALTH_FACT = Table(
    "wealth_fact", build_wealth_fact, _INPUTS, key=("client_id", "snap_date")
)
PROFILE_HISTORY = Table(
    "client_profile_history",
    build_profile_history,
    _INPUTS,
    key=("client_id", "snap_date"),
)
WEALTH_FACT_JOB = _build_job_with_coverage(WEALTH_FACT, "wealth_coverage")
PROFILE_HISTORY_JOB = _build_job_with_coverage(PROFILE_HISTORY, "profile_coverage")


def wealth_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild daily client wealth, and report the rows, clients and dates loaded."""
    return WEALTH_FACT_JOB.run(spark, data_dir, out_dir)


def client_profile_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily client profiles, and report the rows, clients and dates loaded."""
    return PROFILE_HISTORY_JOB.run(spark, data_dir, out_dir)
