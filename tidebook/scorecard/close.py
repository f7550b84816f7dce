"""Monthly close: calculate the scorecard, validate it, apply one repair pass, and publish the error-free months."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.periods import month_of, subtract_months
from tidebook.goals.assignments import CURRENT_ASSIGNMENTS
from tidebook.operators.stacking import create_literal_df
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import catalog_as_of, open_catalog
from tidebook.plans.run_log import TimedStep
from tidebook.scorecard.card import CLOSING_MONTH, SCORECARD, calculate_scorecard
from tidebook.scorecard.history import (
    get_last_close_date,
    record_close,
    build_score_history,
)
from tidebook.scorecard.validation import (
    CLOSE_JOB,
    CORRECTIONS,
    OUTCOMES,
    exit_code,
    find_scorecard_issues,
    list_corrections,
    rescale_weights,
)
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Draft, Store, UnknownTable

REPAIRED_CARD = "repaired_scorecard"
CLOSE_FINDINGS = "close_findings"
PUBLISHED_CARD = "published_scorecard"

_CARD_COUNTS = {
    "people": "count(DISTINCT crm_id)",
    "calculations": "count(*)",
    "failed": "count_if(has_error)",
    "people_fixed": "count(DISTINCT crm_id) FILTER (WHERE was_fixed)",
}
_FINDING_COUNTS = {
    "errors_found": "count_if(severity = 'ERROR' AND was_found)",
    "errors_left": "count_if(severity = 'ERROR' AND NOT is_fixed)",
    "warnings_left": "count_if(severity = 'WARNING' AND NOT is_fixed)",
}
_METRIC_COLUMNS = (
    "people",
    "calculations",
    "failed",
    "errors_found",
    "people_fixed",
    "errors_left",
    "warnings_left",
)
_SUMMARY_SCHEMA = f"yyyymm int, {' bigint, '.join(_METRIC_COLUMNS)} bigint, exit_code int, is_published boolean"


class PeriodClose(NamedTuple):
    """A close date, with an optional override reason for publishing months that have errors."""

    closed_on: date
    override: str | None = None


PAST_CLOSES = (
    PeriodClose(date(2024, 7, 5), "First half-year review"),
    PeriodClose(date(2025, 1, 5)),
    PeriodClose(date(2025, 8, 5), "Restatement before the bonus payment"),
)


def compare_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Merge pre- and post-repair findings, flagging `was_found` (present before) and `is_fixed` (absent after)."""
    combined = before.withColumn("is_early", F.lit(True)).union(
        after.withColumn("is_early", F.lit(False))
    )
    return combined.groupBy(before.columns).agg(
        F.some("is_early").alias("was_found"), F.every("is_early").alias("is_fixed")
    )


def summarise_close_months(card: DataFrame, findings: DataFrame) -> DataFrame:
    """Aggregate close metrics for each month present in the repaired scorecard or the findings."""
    card_counts, finding_counts = (
        df.groupBy("yyyymm").agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
        )
        for df, count_exprs in ((card, _CARD_COUNTS), (findings, _FINDING_COUNTS))
    )
    return (
        card_counts.join(finding_counts, "yyyymm", "full")
        .fillna(0)
        .select("yyyymm", *_METRIC_COLUMNS)
    )


def _overwrite_scope(
    draft: Draft, table: str, rows: DataFrame, month: int | None, person: str | None
) -> DataFrame:
    """Overwrite the given month and person with `rows`, and return all rows of the affected partitions."""
    partitions = [str(month)] if month else draft.store.partitions(table)
    if person:
        rows = rows.unionByName(
            draft.store.read(table, partitions).where(F.col("crm_id") != person)
        )
    return draft.append(table, rows, F.col("yyyymm"), replacing=partitions)


def scorecard_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: int | None = None,
    person: str | None = None,
    closing_month: int = CLOSING_MONTH,
    closed_on: date | None = None,
    override: str | None = None,
) -> DataFrame:
    """Close one or all months and return per-month counts and `exit_code` (1 if errors remain, 2 for warnings).

    A month with errors keeps its previously published rows, unless `override` gives a reason to publish it anyway.
    With `person`, only that person's rows are recalculated, and only in previously closed months; whether a month
    passes still depends on all of its rows. By default the close is dated today and uses all input. With `closed_on`,
    it covers only earlier months and ignores data loaded on or after that date. Both are recorded in the history.
    """
    store = Store(spark, out_dir)
    catalog = open_catalog(spark, data_dir, out_dir)
    close_date = closed_on or date.today()
    if close_date < get_last_close_date(store):
        raise ValueError(
            f"The history already goes up to {get_last_close_date(store)}, and is never rewritten."
        )
    if closed_on:
        catalog = catalog_as_of(catalog, closed_on, SCORECARD)
        closing_month = min(closing_month, subtract_months(month_of(closed_on), 1))
    assignments = catalog.share(CURRENT_ASSIGNMENTS)
    in_scope = F.col("yyyymm") == month if month else F.lit(True)
    if person:
        if REPAIRED_CARD not in store:
            raise UnknownTable(
                "close a month for everybody before recalculating one person"
            )
        assignments = assignments.where(F.col("crm_id") == person)
        catalog = catalog.with_rows(CURRENT_ASSIGNMENTS, assignments)
        in_scope &= F.col("yyyymm").isin(
            *map(
                int, store.partitions(REPAIRED_CARD) + store.partitions(CLOSE_FINDINGS)
            )
        )

    with store.publishing() as draft:
        calculation_step = TimedStep(CLOSE_JOB, "calculation")
        card = calculate_scorecard(catalog, month, closing_month).where(in_scope)
        rescaled = checkpoint(rescale_weights(card))
        row_count, failed_count = rescaled.selectExpr(
            "count(*)", "count_if(has_error)"
        ).first()
        calculation_step.record(
            draft,
            "WARNING" if failed_count else "SUCCESS",
            rows=row_count,
            failed=failed_count,
        )

        validation_step = TimedStep(CLOSE_JOB, "validation")
        unrepaired = rescaled.withColumns(
            {"weight": F.col("old_weight"), "weighted": F.col("old_weighted")}
        )
        issues = (
            find_scorecard_issues(df, assignments, "FULL", closing_month)
            for df in (unrepaired, rescaled)
        )
        repaired, findings, _ = run_concurrently(
            spark,
            partial(
                _overwrite_scope,
                draft,
                REPAIRED_CARD,
                rescaled.select(*card.columns, "was_fixed"),
                month,
                person,
            ),
            partial(
                _overwrite_scope,
                draft,
                CLOSE_FINDINGS,
                compare_findings(*issues).where(in_scope),
                month,
                person,
            ),
            partial(draft.append, CORRECTIONS, list_corrections(rescaled)),
        )
        # Safe to collect: one row per calendar month.
        summaries = summarise_close_months(repaired, findings).collect()
        exit_codes = {
            row: exit_code(row.errors_left, row.warnings_left) for row in summaries
        }
        unresolved = {
            name: sum(row[f"{name}_left"] for row in exit_codes)
            for name in ("errors", "warnings")
        }
        validation_step.record(draft, OUTCOMES[exit_code(**unresolved)], **unresolved)

        publishable_months = [
            row.yyyymm for row, code in exit_codes.items() if code != 1 or override
        ]
        if override:
            TimedStep(CLOSE_JOB, "override").record(
                draft, "WARNING", override, months=list(exit_codes.values()).count(1)
            )
        published = repaired.where(F.col("yyyymm").isin(publishable_months)).drop(
            "was_fixed"
        )
        decisions = {
            row.yyyymm: (code, row.yyyymm in publishable_months)
            for row, code in exit_codes.items()
        }
        run_concurrently(
            spark,
            partial(
                draft.append,
                PUBLISHED_CARD,
                published,
                F.col("yyyymm"),
                replacing=list(map(str, publishable_months)),
            ),
            partial(
                record_close,
                draft,
                repaired.drop("was_fixed"),
                decisions,
                close_date,
                override,
            ),
        )
    return create_literal_df(
        spark, [(*row, *decisions[row.yyyymm]) for row in exit_codes], _SUMMARY_SCHEMA
    )


def published_scorecard_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    closes: Iterable[PeriodClose] = PAST_CLOSES,
) -> DataFrame:
    """Backfill closes after the last recorded one, and return each close's published or withheld scores and changes."""
    root = Store(spark, out_dir).root
    for closed_on, override in sorted(closes, key=lambda close: close.closed_on):
        if closed_on > get_last_close_date(Store(spark, root)):
            scorecard_close(
                spark, data_dir, root, closed_on=closed_on, override=override
            )
    return build_score_history(Store(spark, root))
