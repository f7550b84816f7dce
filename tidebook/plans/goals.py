"""Pipeline that loads the three goal sheets from landing into trusted tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.goals.assignments import ASSIGNMENT_SHEET_JOB
from tidebook.goals.indicators import INDICATOR_DIM, INDICATOR_SHEET_JOB
from tidebook.goals.sheets import GOAL_AUDIT, GoalSheet
from tidebook.goals.targets import TARGET_SHEET_JOB
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog
from tidebook.plans.concurrency import run_concurrently
from tidebook.sources.store import Store

MODES = ("load", "dry-run", "validate-only")
SHEETS = (INDICATOR_SHEET_JOB, ASSIGNMENT_SHEET_JOB, TARGET_SHEET_JOB)

logger = logging.getLogger(__name__)


def _load_sheet(sheet: GoalSheet, store: Store, catalog: Catalog) -> DataFrame:
    catalog.share(sheet.validated)
    _, trusted_df = run_concurrently(
        store.spark,
        partial(sheet.land, store, catalog),
        partial(sheet.promote, store, catalog),
    )
    return trusted_df


def goal_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "load"
) -> DataFrame:
    """Land and apply the unprocessed loads of all three sheets, and return one audit row per sheet and load.

    Assignments and targets are validated against the indicators, so they are skipped if the indicator load fails.
    Mode 'validate-only' only audits the sheets, and 'dry-run' also logs the row counts the trusted tables would
    have. Neither mode touches `out_dir`.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    catalog = Catalog(spark, data_dir)
    if mode == "dry-run":
        for table in (sheet.trusted.table for sheet in SHEETS):
            logger.info("%s would hold %d rows", table.name, catalog[table].count())
    if mode != "load":
        return union_all(sheet.audit(catalog[sheet.validated]) for sheet in SHEETS)

    store = Store(spark, out_dir)
    catalog = catalog.with_rows(
        INDICATOR_DIM, _load_sheet(INDICATOR_SHEET_JOB, store, catalog)
    )
    run_concurrently(
        spark, *(partial(_load_sheet, sheet, store, catalog) for sheet in SHEETS[1:])
    )
    return store.read(GOAL_AUDIT)
