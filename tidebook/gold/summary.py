"""Monthly summaries of the adviser reporting tables, used as a sanity check after a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.functions.periods import get_month_expr
from tidebook.gold.activations import ACTIVATIONS
from tidebook.gold.nps import NPS_BY_ADVISER
from tidebook.gold.performance import RETURN_VS_BENCHMARK
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog
from tidebook.plans.inputs import load, open_catalog
from tidebook.plans.warehouse import LAYERS
from tidebook.silver.staff import ADVISERS, NO_UNIT

ADVISER_TABLES = tuple(
    job.table for job in LAYERS["gold"] if "client_id" not in job.table.key
)


def _summarize_adviser_months(catalog: Catalog) -> DataFrame:
    """Compute `row_count` and `lacks_unit` (any row has no unit) per adviser reporting table, month and adviser."""
    combined_df = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            get_month_expr(df).alias("yyyymm"),
            "adviser_code",
            (
                F.isnull("unit_id")
                if "unit_id" in df.columns
                else F.col("unit_name") == NO_UNIT
            ).alias("lacks_unit"),
        )
        for table, df in zip(ADVISER_TABLES, catalog.get_all(*ADVISER_TABLES))
    )
    return combined_df.groupBy("table_name", "yyyymm", "adviser_code").agg(
        F.count("*").alias("row_count"), F.bool_or("lacks_unit").alias("lacks_unit")
    )


def aggregate_business_totals(
    nps_df: DataFrame, returns_df: DataFrame, activations_df: DataFrame
) -> DataFrame:
    """Compute monthly totals and unweighted means across all advisers."""
    monthly_filter = "horizon = 'month'"
    total_exprs = (
        f"{name}_large + {name}_small AS {name}"
        for name in ("activations", "enablements")
    )
    metrics_df = (
        nps_df.select("yyyymm", "sent", "answered", "response_rate")
        .unionByName(
            returns_df.where(monthly_filter).select(
                "yyyymm", "clients", "above", "share_above"
            ),
            True,
        )
        .unionByName(
            activations_df.where(monthly_filter).selectExpr("yyyymm", *total_exprs),
            True,
        )
    )
    sums = {
        name: sum_or_zero(name, "bigint").alias(name) for name in metrics_df.columns
    }
    return metrics_df.groupBy("yyyymm").agg(
        sums["sent"],
        sums["answered"],
        F.avg("response_rate").alias("mean_response_rate"),
        sums["clients"],
        sums["above"],
        F.avg("share_above").alias("mean_share_above"),
        sums["activations"],
        sums["enablements"],
    )


def reporting_table_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows, advisers and advisers without a unit per adviser reporting table and month."""
    return (
        _summarize_adviser_months(open_catalog(spark, data_dir, out_dir))
        .groupBy("table_name", "yyyymm")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("advisers"),
            F.count_if("lacks_unit").alias("advisers_without_unit"),
        )
    )


def advisers_without_unit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List advisers with no unit in each reporting table, and the affected months, so memberships can be fixed."""
    catalog = open_catalog(spark, data_dir, out_dir)
    unassigned_df = (
        _summarize_adviser_months(catalog)
        .where("lacks_unit")
        .groupBy("table_name", "adviser_code")
        .agg(
            F.count("*").alias("months"),
            F.min("yyyymm").alias("first_yyyymm"),
            F.max("yyyymm").alias("last_yyyymm"),
        )
    )
    return unassigned_df.join(catalog[ADVISERS], "adviser_code", "left").selectExpr(
        "table_name",
        "adviser_code",
        "crm_id",
        "person_name AS adviser_name",
        "months",
        "first_yyyymm",
        "last_yyyymm",
    )


def monthly_business_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute network-wide monthly totals of surveys, clients above the benchmark, activations and enablements."""
    return aggregate_business_totals(
        *load(
            spark, data_dir, out_dir, NPS_BY_ADVISER, RETURN_VS_BENCHMARK, ACTIVATIONS
        )
    )
