"""Reports on client transfers between advisers and firms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import safe_percent
from tidebook.functions.periods import yyyymm
from tidebook.plans.inputs import load
from tidebook.silver.flows import IS_COMPLETED, IS_TRANSFER
from tidebook.sources.landed import ACCOUNT_MOVES


def _get_transfer_requests(account_moves: DataFrame) -> DataFrame:
    requests = account_moves.where(f"{IS_TRANSFER} AND requested_on IS NOT NULL")
    return requests.withColumns(
        {"yyyymm": yyyymm("requested_on"), "is_completed": F.expr(IS_COMPLETED)}
    )


def _mean_days_to_complete(condition: Column) -> Column:
    return F.avg(F.when(condition, F.datediff("move_date", "requested_on"))).alias(
        "mean_days"
    )


def build_transfer_paths(account_moves: DataFrame) -> DataFrame:
    """Build the chronological 'origin->destination' path for each client with at least two completed transfers.

    Duplicate transfers are pre-aggregated into counts, so they do not grow the list that a single task collects.
    """
    step = F.expr(
        "concat(coalesce(origin_code, ''), '->', coalesce(adviser_code, '')) AS step"
    )
    step_counts = (
        account_moves.where(
            f"{IS_TRANSFER} AND {IS_COMPLETED} AND client_id IS NOT NULL"
        )
        .groupBy("client_id", "requested_on", step)
        .agg(F.count("*").alias("copies"))
    )
    client_transfers = step_counts.groupBy("client_id").agg(
        F.sum("copies").alias("transfers"),
        F.min("requested_on").alias("first_request"),
        F.max("requested_on").alias("last_request"),
        F.sort_array(F.collect_list(F.struct("requested_on", "step", "copies"))).alias(
            "steps"
        ),
    )
    path_sql = "substr(array_join(transform(steps, s -> repeat(', ' || s.step, int(s.copies))), ''), 3)"
    return (
        client_transfers.where("transfers >= 2")
        .withColumn("path", F.expr(path_sql))
        .drop("steps")
    )


def summarise_adviser_transfers(account_moves: DataFrame) -> DataFrame:
    """Aggregate requests in and out, clients won and lost, approval rate and turnaround per adviser and month."""
    requests_by_direction = _get_transfer_requests(account_moves).selectExpr(
        "*", "stack(2, true, adviser_code, false, origin_code) AS (is_incoming, code)"
    )
    is_incoming = F.col("is_incoming")
    is_completed = F.col("is_completed")
    won_count = F.count_if(is_incoming & is_completed)
    lost_count = F.count_if(~is_incoming & is_completed)
    return (
        requests_by_direction.where("code <> ''")
        .groupBy(F.col("code").alias("adviser_code"), "yyyymm")
        .agg(
            F.count_if(is_incoming).alias("requests_in"),
            F.count_if(~is_incoming).alias("requests_out"),
            won_count.alias("won"),
            lost_count.alias("lost"),
            (won_count - lost_count).alias("balance"),
            safe_percent(won_count, F.count_if(is_incoming)).alias("approval_pct"),
            _mean_days_to_complete(is_incoming & is_completed),
        )
    )


def compute_approval_rates(account_moves: DataFrame) -> DataFrame:
    """Compute monthly request counts by status, the approval rate and mean days to completion."""
    is_completed = F.col("is_completed")
    return (
        _get_transfer_requests(account_moves)
        .groupBy("yyyymm")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_completed).alias("completed"),
            F.expr("count_if(lower(trim(status)) = 'rejeitada') AS rejected"),
            F.expr("count_if(lower(trim(status)) = 'pendente') AS pending"),
            safe_percent(F.count_if(is_completed), F.count("*")).alias("approval_pct"),
            _mean_days_to_complete(is_completed),
        )
    )


def transfer_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report clients transferred more than once, with their path between advisers."""
    return build_transfer_paths(*load(spark, data_dir, out_dir, ACCOUNT_MOVES))


def transfer_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report clients won and lost per adviser and month."""
    return summarise_adviser_transfers(*load(spark, data_dir, out_dir, ACCOUNT_MOVES))


def transfer_approvals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the network-wide monthly approval rate and turnaround time for transfer requests."""
    return compute_approval_rates(*load(spark, data_dir, out_dir, ACCOUNT_MOVES))
