"""Bitemporal history of the published scorecard, by reporting month and by the dates each version was visible.

The history is append-only. Each close adds its per-month decisions, its scores, and a new version of every scorecard
it publishes. A version is valid until the next one starts, so its end date is derived at read time.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.digests import row_hash
from tidebook.operators.joins import join_dimension
from tidebook.operators.stacking import create_literal_df
from tidebook.plans.concurrency import run_concurrently
from tidebook.scorecard.views import compute_total_scores
from tidebook.sources.store import Draft, Store

CLOSE_DECISIONS = "close_decisions"
CLOSE_SCORES = "close_scores"
CARD_VERSIONS = "scorecard_versions"

_LATEST_CLOSE_NOTE = "scorecard_history.latest"
_CHANGE_KIND = """
    CASE WHEN NOT is_published THEN 'held' WHEN previous_score IS NULL THEN 'new' WHEN score IS NULL THEN 'removed'
         WHEN score <> previous_score THEN 'changed' ELSE 'same' END"""


def get_last_close_date(store: Store) -> date:
    """Return the date of the latest close, or `date.min` if there is none."""
    return date.fromisoformat(
        store.note(_LATEST_CLOSE_NOTE, {"day": date.min.isoformat()})["day"]
    )


def record_close(
    draft: Draft,
    card: DataFrame,
    decisions: Mapping[int, tuple[int, bool]],
    closed_on: date,
    override: str | None,
) -> None:
    """Append a close to the history. `decisions` maps each month to its exit code and whether it is published.

    Idempotent: a month already closed on the same date with the same scorecard and decision is skipped.
    """
    store = draft.store
    last_close = draft.store.note(_LATEST_CLOSE_NOTE, {"number": 0})
    recorded = last_close["months"] if closed_on == get_last_close_date(store) else {}
    # Safe to collect: one row per calendar month.
    checksums = dict(
        card.groupBy("yyyymm")
        .agg(F.sum(row_hash(card, card.columns)).cast("string"))
        .collect()
    )
    outcomes = {
        str(month): [*decision, checksums.get(month)]
        for month, decision in decisions.items()
    }
    changed = {
        month: decision
        for month, decision in decisions.items()
        if outcomes[str(month)] != recorded.get(str(month))
    }
    if not changed and CLOSE_DECISIONS in store:
        return
    close_no = last_close["number"] + 1
    month_col = F.col("yyyymm")
    audit_cols = (
        F.lit(close_no).alias("close_no"),
        F.lit(closed_on).alias("closed_on"),
    )
    decisions_df = create_literal_df(
        store.spark,
        [(month, *decision, override) for month, decision in changed.items()],
        "yyyymm int, exit_code int, is_published boolean, override string",
    )
    published = card.where(
        month_col.isin(
            [month for month, (_, is_published) in changed.items() if is_published]
        )
    )
    run_concurrently(
        store.spark,
        partial(
            draft.append,
            CLOSE_DECISIONS,
            decisions_df.select(*audit_cols, "*", F.session_user().alias("closed_by")),
        ),
        partial(
            draft.append,
            CLOSE_SCORES,
            compute_total_scores(card.where(month_col.isin(list(changed)))).select(
                *audit_cols, "*"
            ),
        ),
        partial(
            draft.append,
            CARD_VERSIONS,
            published.select(*audit_cols, "*"),
            F.concat_ws("_", month_col, "close_no"),
        ),
    )
    draft.note(
        _LATEST_CLOSE_NOTE,
        {
            "number": close_no,
            "day": closed_on.isoformat(),
            "months": recorded | outcomes,
        },
    )


def read_published_as_of(store: Store, as_of: date) -> DataFrame:
    """Return the scorecard as published at the end of `as_of`, with each row's close. Other versions are not read."""
    published = store.read(CLOSE_DECISIONS).where(
        F.col("is_published") & (F.col("closed_on") <= as_of)
    )
    # Safe to collect: one row per calendar month.
    latest_versions = published.groupBy("yyyymm").agg(F.max("close_no")).collect()
    return store.read(
        CARD_VERSIONS, [f"{month}_{close_no}" for month, close_no in latest_versions]
    )


def build_score_history(store: Store) -> DataFrame:
    """Return the calculated score per close, month and person, with the published score before and after the close."""
    window = Window.partitionBy("yyyymm").orderBy("close_no")
    published_no, published_on = (
        F.when(F.col("is_published"), F.col(name)) for name in ("close_no", "closed_on")
    )
    closes = store.read(CLOSE_DECISIONS).select(
        "close_no",
        "closed_on",
        "yyyymm",
        "exit_code",
        "is_published",
        F.max(published_no)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_no"),
        F.max(published_on).over(window).alias("valid_from"),
        F.min(published_on)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("valid_to"),
    )
    # Join each score to its own close, and to every later close for which it is the previously published score.
    exploded_closes = closes.withColumn(
        "scored_at", F.explode(F.array("close_no", "previous_no"))
    )
    scores = store.read(CLOSE_SCORES).selectExpr(
        "crm_id", "yyyymm", "close_no AS scored_at", "score"
    )
    compared = (
        join_dimension(scores, exploded_closes, ["yyyymm", "scored_at"], "inner")
        .groupBy(*closes.columns, "crm_id")
        .agg(
            F.expr("max(IF(scored_at = close_no, score, NULL)) AS score"),
            F.expr("max(IF(scored_at = previous_no, score, NULL)) AS previous_score"),
        )
    )
    return compared.withColumn(
        "published_score", F.expr("IF(is_published, score, previous_score)")
    ).selectExpr(
        "closed_on",
        "yyyymm",
        "crm_id",
        "exit_code",
        "is_published",
        "score",
        "previous_score",
        "published_score",
        "published_score - previous_score AS score_change",
        f"{_CHANGE_KIND} AS change_kind",
        "valid_from",
        "valid_to",
    )
