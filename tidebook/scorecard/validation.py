"""Validation checks that gate scorecard publication, and rescaling of weights that do not sum to 100."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.goals.assignments import PERSON_INDICATOR_KEY, CURRENT_ASSIGNMENTS
from tidebook.plans.catalog import Catalog
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import open_catalog
from tidebook.plans.run_log import RUN_LOG, TimedStep
from tidebook.scorecard.card import (
    CARD_KEY,
    CLOSING_MONTH,
    IS_CARD,
    SCORECARD,
    explode_assignment_months,
    weighted,
)
from tidebook.sources.landed import PROCESSING_LOG
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

FINDINGS = "scorecard_findings"
CORRECTIONS = "scorecard_corrections"
VALIDATION_JOB = "scorecard_validation"
CLOSE_JOB = "scorecard_close"
# Run log statuses, indexed by exit code.
OUTCOMES = ("SUCCESS", "ERROR", "WARNING")
IS_IMPLAUSIBLE = "achievement < -50 OR achievement > 300"

# Each check is an aggregate expression that returns the finding's severity, or null if the group passes.
_PERSON_MONTH_CHECKS = {
    # The person has an assignment for the month but no calculated rows.
    "V01": "IF(count(has_error) = 0, 'ERROR', NULL)",
    # The CARD weights do not sum to 100.
    "V02": f"IF(abs(sum(weight) FILTER (WHERE {IS_CARD}) - 100) >= 0.01, 'ERROR', NULL)",
}
_ROW_CHECKS = {
    # A CARD formula ran without error but returned null.
    "V03": f"IF(any({IS_CARD} AND NOT has_error AND realized IS NULL), 'WARNING', NULL)",
    # A target is missing.
    "V04": "IF(any(indicator_type IN ('CARD', 'GATILHO') AND target_value IS NULL), 'ERROR', NULL)",
    # The achievement is outside the plausible range.
    "V05": f"""CASE WHEN any(achievement < -100 OR achievement > 500) THEN 'ERROR'
                   WHEN any({IS_IMPLAUSIBLE}) THEN 'WARNING' END""",
    # The formula failed.
    "V06": "IF(any(has_error), 'ERROR', NULL)",
    # The weighted achievement does not match achievement * weight / 100.
    "V07": "IF(any(abs(weighted - achievement * weight / 100) > 0.01), 'WARNING', NULL)",
    # The key is duplicated.
    "V08": "IF(count(*) > 1, 'ERROR', NULL)",
}
MODES = {
    "FULL": (*_PERSON_MONTH_CHECKS, *_ROW_CHECKS),
    "BASIC": ("V01", "V03", "V06", "V08"),
    "WEIGHTS": ("V02",),
}


def _run_checks(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    severities = df.groupBy(*CARD_KEY).agg(
        *(F.expr(check).alias(name) for name, check in checks.items())
    )
    return severities.unpivot(list(CARD_KEY), list(checks), "check_id", "severity")


def find_scorecard_issues(
    card: DataFrame,
    assignments: DataFrame,
    mode: str = "FULL",
    closing_month: int = CLOSING_MONTH,
) -> DataFrame:
    """Return one row per finding from the checks in `mode`. Month-level findings use the indicator code '*'."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    expected_months = explode_assignment_months(assignments, closing_month).select(
        "crm_id", "yyyymm"
    )
    person_months = card.unionByName(
        expected_months, allowMissingColumns=True
    ).withColumn("indicator_code", F.lit("*"))
    check_results = _run_checks(person_months, _PERSON_MONTH_CHECKS).unionByName(
        _run_checks(card, _ROW_CHECKS)
    )
    findings = check_results.where(
        F.isnotnull("severity") & F.col("check_id").isin(*MODES[mode])
    )
    return findings.select("check_id", *CARD_KEY, "severity")


def count_severities(findings: DataFrame) -> dict[str, int]:
    """Count findings by severity, under the keys `errors` and `warnings`."""
    counts = findings.selectExpr(
        "count_if(severity = 'ERROR') AS errors",
        "count_if(severity = 'WARNING') AS warnings",
    )
    return counts.first().asDict()


def exit_code(errors: int, warnings: int) -> int:
    """Return 1 if there are errors, 2 if there are only warnings, and 0 otherwise."""
    return 1 if errors else 2 if warnings else 0


def find_recurring_issues(findings: DataFrame, min_months: int = 3) -> DataFrame:
    """Return the errors that occur for the same person and indicator in at least `min_months` months."""
    issues = (
        findings.where("severity = 'ERROR'")
        .groupBy("check_id", *PERSON_INDICATOR_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("yyyymm").alias("first_yyyymm"),
            F.max("yyyymm").alias("last_yyyymm"),
        )
    )
    return issues.where(F.col("occurrences") >= min_months)


def summarise_validation_runs(
    log: DataFrame, run_date: date, recent_days: int = 30
) -> DataFrame:
    """Aggregate validation run counts, statuses and durations by day, and by mode for the last `recent_days` days."""
    normalised = log.withColumns(
        {name: F.upper(F.trim(name)) for name in ("processing_type", "status")}
    )
    validations = normalised.where(F.col("processing_type").startswith("VALIDATION"))
    day = F.to_date("start_time")
    scopes = F.array_compact(
        F.array(
            F.lit("day"),
            F.when(day >= F.date_sub(F.lit(run_date), recent_days), "mode"),
        )
    )
    is_daily = F.col("scope") == "day"
    grouped = validations.withColumn("scope", F.explode(scopes)).groupBy(
        "scope",
        F.when(is_daily, day).alias("validation_date"),
        F.when(~is_daily, F.col("processing_type")).alias("processing_type"),
    )
    return grouped.agg(
        F.count("*").alias("validations"),
        F.expr("count_if(status = 'SUCCESS') AS successful"),
        F.expr("count_if(status = 'WARNING') AS warned"),
        F.expr("count_if(status = 'ERROR') AS failed"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def extract_validation_runs(run_log: DataFrame) -> DataFrame:
    """Map the validations in a store's run log, including those run by the close job, to the processing log schema."""
    job, step = F.col("job"), F.col("step")
    mode = F.when(job == VALIDATION_JOB, step).when(
        (job == CLOSE_JOB) & (step == "validation"), "FULL"
    )
    return (
        run_log.withColumn("mode", mode)
        .where("mode IS NOT NULL")
        .selectExpr(
            "concat('VALIDATION_', mode) AS processing_type",
            "logged_at - make_dt_interval(0, 0, 0, seconds) AS start_time",
            "int(round(seconds)) AS duration_seconds",
            "status",
        )
    )


def rescale_weights(card: DataFrame) -> DataFrame:
    """Rescale each person's monthly CARD weights to sum to 100, adding the old values and a `was_fixed` flag.

    Every weighted achievement is recomputed. Rounding remainders are not redistributed.
    """
    weight_sum = F.sum(F.expr(f"IF({IS_CARD}, weight, 0)")).over(
        Window.partitionBy("crm_id", "yyyymm")
    )
    return (
        card.withColumns(
            {
                "old_weight": F.col("weight"),
                "old_weighted": F.col("weighted"),
                "weight_sum": weight_sum,
            }
        )
        .withColumn(
            "was_fixed",
            F.expr(f"{IS_CARD} AND weight_sum > 0 AND abs(weight_sum - 100) >= 0.01"),
        )
        .withColumn(
            "weight",
            F.expr(
                "IF(was_fixed, CAST(100 * weight / weight_sum AS decimal(18,2)), weight)"
            ),
        )
        .withColumn("weighted", weighted())
        .drop("weight_sum")
    )


def list_corrections(rescaled: DataFrame) -> DataFrame:
    """Return the rows that `rescale_weights` changed, with their old and new values."""
    return rescaled.where(
        "weight <> old_weight OR weighted IS DISTINCT FROM old_weighted"
    ).select(
        F.localtimestamp().alias("corrected_at"),
        *CARD_KEY,
        "old_weight",
        "weight",
        "old_weighted",
        "weighted",
    )


def _find_catalog_issues(
    catalog: Catalog, mode: str = "FULL", closing_month: int = CLOSING_MONTH
) -> DataFrame:
    return find_scorecard_issues(
        catalog.share(SCORECARD), catalog[CURRENT_ASSIGNMENTS], mode, closing_month
    )


def scorecard_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "FULL",
    closing_month: int = CLOSING_MONTH,
) -> DataFrame:
    """Run the checks in `mode` on the scorecard, store the findings and log a summary."""
    store = Store(spark, out_dir)
    step = TimedStep(VALIDATION_JOB, mode)
    with store.publishing() as txn:
        findings = txn.replace(
            FINDINGS,
            _find_catalog_issues(
                open_catalog(spark, data_dir, out_dir), mode, closing_month
            ),
        )
        counts = count_severities(findings)
        step.record(txn, OUTCOMES[exit_code(**counts)], **counts)
    return findings


def validation_monitoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = date(2025, 7, 15),
) -> DataFrame:
    """Summarise validation statuses and durations from the processing log and, if present, the store's run log."""
    log = PROCESSING_LOG.read(spark, data_dir)
    if out_dir and RUN_LOG in (store := Store(spark, out_dir)):
        log = log.unionByName(
            extract_validation_runs(store.read(RUN_LOG)), allowMissingColumns=True
        )
    return summarise_validation_runs(log, run_date)


def scorecard_recurring_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation errors that recur for the same person and indicator."""
    return find_recurring_issues(
        _find_catalog_issues(open_catalog(spark, data_dir, out_dir))
    )


def scorecard_autofix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescale the stored scorecard's weights and log each correction. Return all CARD rows with old and new weights."""
    store = Store(spark, out_dir)
    card = open_catalog(spark, data_dir, out_dir)[SCORECARD]
    rescaled = checkpoint(rescale_weights(card))
    with store.publishing() as txn:
        run_concurrently(
            spark,
            partial(
                txn.replace,
                SCORECARD.name,
                rescaled.select(card.columns),
                F.col("yyyymm"),
            ),
            partial(txn.append, CORRECTIONS, list_corrections(rescaled)),
        )
    return rescaled.where(IS_CARD).select(
        *CARD_KEY, "old_weight", "weight", "achievement", "weighted", "was_fixed"
    )
