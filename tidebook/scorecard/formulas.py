"""Evaluate the catalogue's formulas per adviser and month, isolating failures to the formula that caused them.

Formulas over the same source are batched into a single aggregation. They run in ANSI mode regardless of the caller's
session settings, so an overflow raises an error instead of producing a wrong result.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark import errors
from pyspark.errors.exceptions.captured import convert_exception
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.periods import month_from_column
from tidebook.goals.indicators import INDICATOR_DIM
from tidebook.operators.stacking import create_literal_df, union_all
from tidebook.plans.catalog import Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import open_catalog
from tidebook.scorecard.formula_columns import REALIZED_TYPE, FormulaCompiler
from tidebook.scorecard.formula_text import Formula, FormulaError
from tidebook.session import get_session_with_settings
from tidebook.silver.surveys import SURVEY_FACT
from tidebook.sources.landed import ACCOUNT_MOVES, CLIENT_SNAPSHOTS, FLOW_LEDGER
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

FORMULA_FAILURES = "formula_failures"
# Maps each allowed source table to its date column.
SOURCES = {
    FLOW_LEDGER: "flow_date",
    ACCOUNT_MOVES: "move_date",
    CLIENT_SNAPSHOTS: "snap_date",
    SURVEY_FACT: "answered_on",
}
SOURCE_DATES = {table.name: date_column for table, date_column in SOURCES.items()}
# Maximum number of formulas per source scan, to keep each query plan small.
FORMULAS_PER_PASS = 100

_RESULT_SCHEMA = f"indicator_code string, adviser_code string, yyyymm int, realized {REALIZED_TYPE}, failure string"
# Errors an expression can raise. Infrastructure errors, such as a lost executor or unreadable file, still fail the job.
_EXPRESSION_ERRORS = (
    FormulaError,
    errors.AnalysisException,
    errors.NumberFormatException,
    errors.DateTimeException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
    errors.UnsupportedOperationException,
)


def _with_strict_sql(rows: DataFrame) -> DataFrame:
    ansi_session = get_session_with_settings(
        rows.sparkSession, {"spark.sql.ansi.enabled": "true"}
    )
    # A union inherits the session of its left operand.
    return (
        rows
        if ansi_session is rows.sparkSession
        else ansi_session.range(0).drop("id").unionByName(rows, True)
    )


@contextmanager
def _suppress_stack_traces() -> Iterator[None]:
    """Temporarily disable Spark's query error logger, since formula failures are expected and recorded separately."""
    logger = PySparkLogger.getLogger("DataFrameQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def build_formula_aggregation(
    rows: DataFrame, dated_by: str, formulas: Mapping[str, Formula]
) -> DataFrame:
    """Build a single aggregation of all `formulas` over `rows`, with one row per indicator, adviser and month."""
    conditions, values = zip(*map(FormulaCompiler(rows).build, formulas.values()))
    results = (
        F.struct(
            F.lit(code).alias("indicator_code"),
            value.alias("realized"),
            F.count_if(condition).alias("rows"),
        )
        for code, condition, value in zip(formulas, conditions, values)
    )
    filtered = rows.where(
        F.isnotnull("adviser_code") & F.isnotnull(dated_by) & reduce(or_, conditions)
    )
    monthly = filtered.groupBy(
        "adviser_code", month_from_column(dated_by).alias("_month")
    ).agg(F.array(*results).alias("results"))
    return (
        monthly.select("adviser_code", "_month", F.inline("results"))
        .where("rows > 0")
        .selectExpr(
            "indicator_code",
            "adviser_code",
            "_month AS yyyymm",
            "realized",
            "string(NULL) AS failure",
        )
    )


def _build_failure_rows(spark: SparkSession, reasons: Mapping[str, str]) -> DataFrame:
    return create_literal_df(
        spark,
        [(code, None, None, None, reason) for code, reason in reasons.items()],
        _RESULT_SCHEMA,
    )


def _checkpoint_results(results: DataFrame) -> DataFrame:
    """Checkpoint a batch's results, unwrapping task exceptions (e.g. a bad regex) from Spark's stage failure."""
    try:
        return checkpoint(results)
    except Py4JJavaError as error:
        java_error = error.java_exception
        if java_error.getCause() is None or not str(java_error.getMessage()).startswith(
            "Job aborted due to stage failure"
        ):
            raise
        raise convert_exception(java_error.getCause()) from error


def _evaluate_with_bisection(
    rows: DataFrame, dated_by: str, formulas: dict[str, Formula]
) -> list[DataFrame]:
    """Evaluate a batch. On an expression error, bisect it recursively to isolate the failing formulas."""
    try:
        return [
            _checkpoint_results(build_formula_aggregation(rows, dated_by, formulas))
        ]
    except _EXPRESSION_ERRORS as error:
        if len(formulas) > 1:
            halves = (dict(list(formulas.items())[offset::2]) for offset in range(2))
            return [
                df
                for half in halves
                for df in _evaluate_with_bisection(rows, dated_by, half)
            ]
        return [
            _build_failure_rows(
                rows.sparkSession,
                dict.fromkeys(formulas, str(error).strip().splitlines()[0]),
            )
        ]


def _can_resolve(rows: DataFrame, dated_by: str, formulas: dict[str, Formula]) -> bool:
    try:
        build_formula_aggregation(rows, dated_by, formulas)
    except _EXPRESSION_ERRORS:
        return False
    return True


def _evaluate_batch(
    rows: DataFrame, dated_by: str, formulas: dict[str, Formula]
) -> list[DataFrame]:
    """Evaluate a batch, first isolating formulas that fail analysis (no scan needed) so the rest share one scan."""
    rows, unresolved = _with_strict_sql(rows), []
    if not _can_resolve(rows, dated_by, formulas):
        unresolved = [
            code
            for code, formula in formulas.items()
            if not _can_resolve(rows, dated_by, {code: formula})
        ]
    resolved = {
        code: formula for code, formula in formulas.items() if code not in unresolved
    }
    batches = [resolved, *({code: formulas[code]} for code in unresolved)]
    return [
        df
        for batch in batches
        if batch
        for df in _evaluate_with_bisection(rows, dated_by, batch)
    ]


def evaluate_formulas(
    indicators: DataFrame,
    sources: Mapping[str, DataFrame],
    date_columns: Mapping[str, str] = SOURCE_DATES,
) -> DataFrame:
    """Compute `realized` per active indicator, adviser and month. A failed formula yields one row with its `failure`.

    `date_columns` maps each source to its date or `yyyymm` column. Division by zero returns null; overflow fails.
    """
    spark = indicators.sparkSession
    formulas_by_source = {name: [] for name in sources}
    failures = {}
    definitions = indicators.where("is_active").select(
        "indicator_code", "formula", "aggregation"
    )
    for code, text, aggregation in sorted(
        definitions.collect(), key=lambda row: row.indicator_code
    ):
        try:
            formula = Formula.read(text, aggregation, sources)
            formulas_by_source[formula.source].append((code, formula))
        except FormulaError as error:
            failures[code] = str(error)
    batches = (
        partial(
            _evaluate_batch,
            sources[name],
            date_columns[name],
            dict(formulas[start : start + FORMULAS_PER_PASS]),
        )
        for name, formulas in formulas_by_source.items()
        for start in range(0, len(formulas), FORMULAS_PER_PASS)
    )
    with _suppress_stack_traces():
        results = run_concurrently(spark, *batches)
    return union_all(
        [
            _build_failure_rows(spark, failures),
            *(df for batch_dfs in results for df in batch_dfs),
        ]
    )


def _build_formula_results(indicators: DataFrame, *sources: DataFrame) -> DataFrame:
    return evaluate_formulas(indicators, dict(zip(SOURCE_DATES, sources, strict=True)))


FORMULA_RESULTS = Table(
    "formula_results", _build_formula_results, (INDICATOR_DIM, *SOURCES)
)


def scorecard_formulas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each indicator's result per adviser and month, and store the error messages of failed formulas."""
    store = Store(spark, out_dir)
    results = open_catalog(spark, data_dir, out_dir)[FORMULA_RESULTS]
    with store.publishing() as draft:
        draft.replace(
            FORMULA_FAILURES,
            results.where("failure IS NOT NULL").select("indicator_code", "failure"),
        )
    return results.withColumn("has_error", F.isnotnull("failure")).drop("failure")
