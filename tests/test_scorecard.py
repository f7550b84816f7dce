"""Test formula evaluation, achievement and scorecard validation. The malicious formulas are synthetic."""

import pytest

from tests.building import make_df, session_settings, values, write_input_tables
from tidebook.scorecard.card import achievement, scorecard, weighted
from tidebook.scorecard.formula_text import Formula, FormulaError
from tidebook.scorecard.formulas import SOURCE_DATES, evaluate_formulas
from tidebook.scorecard.validation import (
    CORRECTIONS,
    exit_code,
    find_scorecard_issues,
    scorecard_autofix,
    scorecard_validation,
    validation_monitoring,
)
from tidebook.scorecard.views import compute_total_scores
from tidebook.sources.landed import FLOW_LEDGER
from tidebook.sources.store import Store

VALID_FORMULAS = {
    ("SUM", "amount from FLOW_LEDGER"): 7,
    ("AVG", "amount FROM flow_ledger"): 2.3333,
    ("MIN", "abs(flow_ledger.amount) FROM flow_ledger"): 1,
    (
        "COUNT",
        "* FROM flow_ledger WHERE channel = 'a; select from x where (' OR amount < 0",
    ): 2,
    (
        "COUNT",
        "DISTINCT client_id FROM flow_ledger WHERE channel <> '${env:HOME}{0}'",
    ): 2,
    (
        "MAX",
        "EXTRACT(YEAR FROM flow_date) FROM flow_ledger WHERE channel IS DISTINCT FROM 'x'",
    ): 2025,
    ("SUM", "direction / 2 FROM flow_ledger\nWHERE `amount` > 0"): 1,
    ("SUM", "amount / (direction - 1) FROM flow_ledger"): 2,
    ("SUM", "CAST(channel AS int) FROM flow_ledger"): None,
    (
        "CUSTOM",
        "SUM(amount) / COUNT(*) FILTER (WHERE amount = 0) FROM flow_ledger",
    ): None,
    ("CUSTOM", "MAX(amount) - MIN(amount) FROM flow_ledger WHERE direction = 1"): 9,
    ("SUM", "amount /* it's; signed */ FROM flow_ledger -- net, don't filter"): 7,
    (
        "COUNT",
        "* FROM flow_ledger WHERE channel <> '--' AND 1 / -abs(direction + 1) / 2e-1 < 0",
    ): 2,
    ("SUM", "8 / CASE WHEN amount > 5 THEN 0 ELSE 2 END * 3 % 5 FROM flow_ledger"): 4,
    ("COUNT", "* FROM flow_ledger WHERE (amount > 0) = 1"): 2,
    ("MAX", "direction * 2000000000.0 * 2 FROM flow_ledger"): 4_000_000_000,
    (
        "MAX",
        "direction*2000000000*2 FROM flow_ledger WHERE (amount > 0) = 1 AND channel <> '2 * 3'",
    ): 4_000_000_000,
    (
        "CUSTOM",
        "COUNT(*) * MAX(direction + 2147483647) FROM flow_ledger WHERE (amount > 0) = 1",
    ): 2
    ** 32,
    ("COUNT", "* FROM flow_ledger WHERE (direction * 50000 * 50000 > 0) = 1"): 2,
    ("MAX", "direction * 2000000000 * 2 FROM flow_ledger;"): 4_000_000_000,
    (
        "SUM",
        "mod(amount - 1, direction - 1) + pmod(7, direction - 1) * 0 + 4 DIV (direction - 1) FROM flow_ledger",
    ): -3,
    (
        "COUNT",
        "* FROM flow_ledger WHERE adviser_code IN (7, 8) AND amount NOT BETWEEN 2 AND 9 OR channel = 1",
    ): 3,
    (
        "COUNT",
        "* FROM flow_ledger WHERE TRIM(LEADING 't' FROM channel) || '%' LIKE 'e_!%' ESCAPE '!'",
    ): 2,
    (
        "MAX",
        "position('e' IN substring(trim(channel), 1, 3)) FROM flow_ledger WHERE flow_date > DATE '2025-01-05'",
    ): 2,
    (
        "CUSTOM",
        "percentile(amount, 0.5) + AVG(DISTINCT direction) FROM flow_ledger WHERE amount < 10",
    ): -1.5,
}
INVALID_FORMULAS = [
    ("SUM", "missing_column FROM flow_ledger"),
    ("SUM", "amount + FROM flow_ledger"),
    ("SUM", "amount FROM flow_ledger WHERE"),
    ("SUM", "SUM(amount) FROM flow_ledger"),
    ("CUSTOM", "amount FROM flow_ledger"),
    ("MAX", "flow_date FROM flow_ledger"),
    ("SUM", "no_such_function(amount) FROM flow_ledger"),
    ("SUM", None),
    ("SUM", "amount FROM flow_ledger WHERE date_format(flow_date, 'YYYY') = '2024'"),
    ("SUM", "amount FROM flow_ledger WHERE channel RLIKE '('"),
    ("SUM", "amount FROM flow_ledger WHERE 'x' RLIKE channel"),
    ("SUM", "to_number(channel, '999') FROM flow_ledger"),
    ("SUM", "array(1, 2)[direction + 5] FROM flow_ledger"),
    ("MAX", "direction * 9000000000000000000 * 2 FROM flow_ledger"),
    ("SUM", "xpath_int(channel, 'a') FROM flow_ledger"),
    ("MAX", "CAST(amount * 30 AS tinyint) FROM flow_ledger WHERE (amount > 0) = 1"),
    ("SUM", "amount * 1e30 FROM flow_ledger"),
    ("MAX", "exp(amount * 1000) FROM flow_ledger"),
    ("SUM", "amount FROM flow_ledger /* never closed"),
]
INDICATORS_SCHEMA = (
    "indicator_code string, aggregation string, formula string, is_active boolean"
)
CARD = """indicator_code string, weight decimal(18,2), achievement decimal(5,2), weighted decimal(5,2), crm_id string,
    yyyymm int, indicator_type string, has_error boolean, realized int, target_value int, status string"""
VALID_ROW = ("P1", 202501, "CARD", False, 1, 1)


def test_evaluates_valid_formulas_and_isolates_failures(spark):
    ledger = [
        (1, "2025-01-05", "7", "a; select from x where (", 1, 10),
        (1, "2025-01-06", "7", "ted", 1, 1),
        (2, "2025-01-07", "7", "ted", -1, -4),
    ]
    definitions = [
        *VALID_FORMULAS,
        *INVALID_FORMULAS,
        ("SUM", "amount FROM flow_ledger WHERE false"),
    ]
    indicators_df = make_df(
        spark,
        INDICATORS_SCHEMA,
        [(str(i), *definition, True) for i, definition in enumerate(definitions)],
    )
    result_df = evaluate_formulas(
        indicators_df, {"flow_ledger": make_df(spark, FLOW_LEDGER, ledger)}
    )
    rows = values(result_df, "indicator_code", "realized", "failure")
    assert {
        definitions[int(code)]: realized
        for code, realized, failure in rows
        if not failure
    } == VALID_FORMULAS
    assert {definitions[int(code)] for code, _, failure in rows if failure} == set(
        INVALID_FORMULAS
    )
    assert result_df.sparkSession.conf.get("spark.sql.ansi.enabled") == "true"


def test_evaluates_formulas_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr("tidebook.scorecard.formulas.FORMULAS_PER_PASS", 2)
    definitions = [
        (str(factor), "SUM", f"{factor} * amount FROM flow_ledger", True)
        for factor in range(5)
    ]
    indicators_df = make_df(spark, INDICATORS_SCHEMA, definitions)
    ledger_df = make_df(spark, FLOW_LEDGER, [(1, "2025-01-06", "7", "ted", 1, 1)])
    assert values(
        evaluate_formulas(indicators_df, {"flow_ledger": ledger_df}), "realized"
    ) == [0, 1, 2, 3, 4]


def test_formula_overflow_fails_even_when_session_disables_ansi_mode(spark):
    formula_texts = {
        "NET": "amount FROM flow_ledger",
        "WRAPS": "CAST(amount AS tinyint) FROM flow_ledger",
    }
    indicators_df = make_df(
        spark,
        INDICATORS_SCHEMA,
        [(code, "SUM", text, True) for code, text in formula_texts.items()],
    )
    ledger_df = make_df(spark, FLOW_LEDGER, [(1, "2025-01-06", "7", "ted", 1, 300)])
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        result_df = evaluate_formulas(indicators_df, {"flow_ledger": ledger_df})
    assert values(result_df.selectExpr("realized", "failure IS NOT NULL")) == [
        (None, True),
        (300, False),
    ]


def test_unreadable_source_raises_instead_of_recording_formula_failure(spark, tmp_path):
    (tmp_path / "flow_ledger.parquet").write_text("This stands in for a damaged file.")
    definitions = [("NET", "SUM", "amount FROM flow_ledger", True)]
    indicators_df = make_df(spark, INDICATORS_SCHEMA, definitions)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        evaluate_formulas(
            indicators_df, {"flow_ledger": FLOW_LEDGER.read(spark, str(tmp_path))}
        )


@pytest.mark.parametrize(
    "text",
    [
        "amount FROM people",
        "amount FROM flow_ledger; DROP TABLE people",
        "amount FROM flow_ledger JOIN people",
        "amount FROM flow_ledger WHERE amount > (SELECT 1)",
        "amount FROM flow_ledger WHERE EXISTS (FROM account_moves)",
        "amount FROM flow_ledger WHERE true) OR (true",
        "amount) + SUM(amount FROM flow_ledger",
        "`reflect`('java.lang.System', 'exit', 1) FROM flow_ledger",
        "IDENTIFIER('ref' || 'lect')('java.lang.System', 'gc') FROM flow_ledger",
        "length('\\'' || java_method('java.lang.System', 'gc') || '\\'') FROM flow_ledger",
        "amount /* ' */ FROM flow_ledger WHERE raise_error(1) /* ' */",
        "amount FROM flow_ledger UNION SELECT 1",
        "amount FROM parquet.`/flow_ledger`",
        "SUM(amount) OVER () FROM flow_ledger",
        "amount, direction FROM flow_ledger",
        "fill in by hand",
    ],
)
def test_formula_parser_rejects_sql_injection_and_unsupported_syntax(spark, text):
    with pytest.raises(FormulaError):
        Formula.read(text, "SUM", SOURCE_DATES)


def test_achievement_handles_inversion_clamps_and_rounds_once(spark):
    cases = {
        (90, 100, False): 90,
        (90, 100, True): 110,
        ("12.345", 100, True): 187.66,
        ("9" * 24, "0.01", False): 999.99,
        (50, 1, True): -999.99,
        (1, 0, False): None,
        (None, 5, False): None,
    }
    schema = "case_no int, realized decimal(28,4), target_value decimal(18,2), is_inverted boolean"
    df = make_df(
        spark, schema, [(case_no, *case) for case_no, case in enumerate(cases)]
    )
    assert values(df.select("case_no", achievement())) == list(
        enumerate(cases.values())
    )


def test_total_score_sums_weighted_achievements(spark):
    rows = [
        (code, weight, achievement_pct, None, *VALID_ROW)
        for code, weight, achievement_pct in zip(
            "ABCD", (40, 10, 20, 30), (90, 90, 150, 85)
        )
    ]
    assert values(
        compute_total_scores(
            make_df(spark, CARD, rows).withColumn("weighted", weighted())
        ),
        "score",
    ) == [100.5]


@pytest.mark.parametrize(
    "mode, checks",
    [
        ("FULL", ["V01", "V02", "V05", "V07", "V08"]),
        ("BASIC", ["V01", "V08"]),
        ("WEIGHTS", ["V02"]),
    ],
)
def test_each_validation_mode_reports_expected_issues(spark, mode, checks):
    scorecard_df = make_df(
        spark,
        CARD,
        [
            ("A", 30, 100, 31, *VALID_ROW),
            ("B", 30, 400, 120, *VALID_ROW),
            ("B", 30, 400, 120, *VALID_ROW),
        ],
    )
    person_quarters_df = make_df(
        spark, "crm_id string, quarter string", [("P1", "2025-Q1")]
    )
    assert (
        values(
            find_scorecard_issues(
                scorecard_df, person_quarters_df, mode, closing_month=202502
            ),
            "check_id",
        )
        == checks
    )


def test_exit_codes():
    assert [
        exit_code(errors, warnings) for errors, warnings in ((0, 0), (1, 5), (0, 5))
    ] == [0, 1, 2]


def test_stored_scorecard_is_reprocessed_by_month_autofixed_and_validated(
    spark, store, tmp_path
):
    def write_inputs(subdir: str, amount: int) -> str:
        goal_key = {"crm_id": "P1", "indicator_code": "NET"}
        weights = [
            {
                **goal_key,
                "sheet": "assignments",
                "indicator_type": "CARD",
                "weight": "50",
                "valid_from": "2025-01-01",
                "valid_to": "2025-03-31",
            }
        ]
        targets = [
            {
                **goal_key,
                "sheet": "targets",
                "period_start": f"2025-{month:02d}-01",
                "target_value": "100",
            }
            for month in range(1, 13)
        ]
        return write_input_tables(
            tmp_path / subdir,
            people=[("P1", "Name", "7")],
            indicator_sheet=[
                (
                    1,
                    "2025-01-01",
                    "NET",
                    "Net",
                    None,
                    None,
                    None,
                    "amount FROM flow_ledger",
                    None,
                    "1",
                    "card",
                )
            ],
            goal_sheets=[
                {**row, "row_id": row_id}
                for row_id, row in enumerate(weights + targets)
            ],
            flow_ledger=[
                (1, f"2025-0{month}-05", "7", "ted", 1, amount) for month in (1, 2, 3)
            ],
        )

    scorecard(spark, write_inputs("first", 80), store.root)
    restated_dir = write_inputs("restated", 120)
    scorecard_df = scorecard(spark, restated_dir, store.root, month=202502)
    assert values(scorecard_df, "yyyymm", "weighted") == [
        (202501, 40),
        (202502, 60),
        (202503, 40),
    ]
    assert values(scorecard_autofix(spark, restated_dir, store.root), "weighted") == [
        80,
        80,
        120,
    ]
    assert scorecard_validation(spark, restated_dir, store.root).isEmpty()

    reopened_store = Store(spark, store.root)
    assert (
        values(reopened_store.read(CORRECTIONS), "old_weight", "weight")
        == [(50, 100)] * 3
    )
    assert (
        values(
            validation_monitoring(spark, restated_dir, store.root),
            "validations",
            "successful",
        )
        == [(1, 1)] * 2
    )
