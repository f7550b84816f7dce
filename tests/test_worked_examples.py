"""Check silver tables, gold tables and scorecard views against hand-calculated values."""

import json

from pytest import approx

from tests.building import make_file_rows, make_df, values
from tidebook.gold.client_360 import client_360
from tidebook.scorecard.reporting import (
    REPORTING_FAILURES,
    STANDARD_CATALOGUE,
    Indicator,
    reporting_scorecard,
)
from tidebook.scorecard.views import (
    build_dashboard,
    build_timeseries,
    classify_scores,
    rank_people,
)
from tidebook.silver.staff import build_staff
from tidebook.silver.wealth import client_profile_history
from tidebook.sources.landed import ORG_UNITS, PEOPLE
from tidebook.sources.store import Store

ADVISER = [("P1", "Name", "7")]
CARD = """crm_id string, yyyymm int, achievement decimal(5,2), realized decimal(28,4), indicator_code string,
    indicator_type string, weight decimal(18,2), weighted decimal(5,2), status string, has_error boolean"""


def make_rate_file(**percent_by_day: float) -> list[tuple]:
    entries = [
        {"data": day[1:].replace("_", "/"), "valor": str(rate)}
        for day, rate in percent_by_day.items()
    ]
    return make_file_rows("cdi_2025-07-01.json", "2025-07-02", [json.dumps(entries)])


def make_wealthy_client_tables(
    returns: list[float | None], wealth: float = 300_000
) -> dict[str, list]:
    client_ids = range(len(returns))
    return {
        "client_snapshots": [
            {
                "client_id": client_id,
                "snap_date": "2025-01-15",
                "adviser_code": "7",
                "net_wealth": wealth,
            }
            for client_id in client_ids
        ],
        "client_register": [
            {"client_id": client_id, "tax_id": "1" * 11} for client_id in client_ids
        ],
        "monthly_returns": [
            (client_id, "2025-02-01", 2025, 1, returns[client_id], "2025-02-02")
            for client_id in client_ids
        ],
    }


def make_scorecard(spark, *rows: tuple):
    """Build a scorecard for one indicator with weight 100 from `(crm_id, yyyymm, achievement, realized)` rows."""
    return make_df(
        spark, CARD, [(*row, "NET", "CARD", 100, row[2], None, False) for row in rows]
    )


def test_profile_age_increments_on_birthday_and_tenure_counts_partial_months(run):
    def make_snapshot(
        snap_date: str, net_wealth: int | None, declared_wealth: int
    ) -> dict:
        base_fields = {"client_id": 1, "adviser_code": "7", "birth_date": "2007-01-31"}
        return {
            **base_fields,
            "snap_date": snap_date,
            "net_wealth": net_wealth,
            "declared_wealth": declared_wealth,
        }

    snapshots = [
        make_snapshot("2025-01-01", 5, 0),
        make_snapshot("2025-01-31", None, 4),
        make_snapshot("2025-02-01", 5, 4),
    ]
    profiles_df = run(
        client_profile_history,
        client_snapshots=[
            *snapshots,
            {**make_snapshot("2025-02-01", 1, 4), "adviser_code": "8"},
        ],
    )
    assert values(
        profiles_df, "months_as_client", "age_band", "sow_fraction", "status"
    ) == [
        (0, "Menor de 18", None, "INATIVO"),
        (1, "18-25", 0, "INATIVO"),
        (2, "18-25", 1, "INATIVO"),
    ]


def test_client_360_keeps_flow_only_months_and_forward_fills_last_score(run):
    answers = [
        ("a", "2025-02-28", 3),
        ("b", "2025-02-28", 8),
        ("c", "2025-03-01", -1),
        ("d", "2025-04-01", 10),
    ]
    result_df = run(
        client_360,
        client_snapshots=[
            {
                "client_id": 1,
                "snap_date": "2025-01-31",
                "adviser_code": "7",
                "net_wealth": 50,
            }
        ],
        flow_ledger=[
            (1, "2025-03-05", "7", "ted", 1, 5),
            (1, "2025-03-06", "8", "ted", -1, -2),
        ],
        survey_records=[
            {
                "survey_id": survey_id,
                "side": "answer",
                "client_id": 1,
                "answered_on": day,
                "adviser_score": score,
            }
            for survey_id, day, score in answers
        ],
    )
    assert values(result_df, "yyyymm", "net_wealth", "net_flow", "last_score") == [
        (202501, 50, 0, None),
        (202503, None, 3, 8),
    ]


def test_score_combines_four_reporting_tables_despite_invalid_formula(
    spark, store, run
):
    effort_rows = [
        ["Ano/Mês", "Código AAI", "IEA final"],
        ["202501", "A7", "0,85"],
        [],
        ["Total"],
    ]
    catalogue = (*STANDARD_CATALOGUE, Indicator("RAW", "amount FROM flow_ledger", 5, 1))
    scorecard_df = run(
        lambda *inputs: reporting_scorecard(*inputs, store.root, catalogue),
        people=ADVISER,
        flow_ledger=[(1, "2025-01-10", "7", "ted", 1, 450_000)],
        account_moves=[
            (n, "ativacao", "2025-01-10", "7", None, None, None, "acima de 300k")
            for n in range(3)
        ],
        drop_files=make_rate_file(d02_01_2025=1)
        + make_file_rows("iea_2025-01-31.csv", "2025-02-01", *effort_rows),
        **make_wealthy_client_tables([2] * 9 + [0] * 11),
    )
    assert values(
        scorecard_df, "indicator_code", "achievement", "weighted", "score", "has_error"
    ) == [
        ("ABOVE_BENCHMARK", 90, 9, 100.5, False),
        ("BIG_OPENINGS", 150, 30, 100.5, False),
        ("EFFORT", 85, 25.5, 100.5, False),
        ("NET_FLOW", 90, 36, 100.5, False),
        ("RAW", None, None, 100.5, True),
    ]
    assert values(Store(spark, store.root).read(REPORTING_FAILURES)) == [
        ("RAW", "unknown source flow_ledger")
    ]


def test_rescoring_one_month_from_reporting_tables_preserves_other_months(store, run):
    for amount, month in ((1, None), (2, 202502)):
        scorecard_df = run(
            lambda *inputs: reporting_scorecard(
                *inputs, store.root, STANDARD_CATALOGUE[:1], month
            ),
            flow_ledger=[
                (1, day, "7", "ted", 1, amount) for day in ("2025-01-31", "2025-02-01")
            ],
        )
    assert values(scorecard_df, "yyyymm", "realized") == [(202501, 1), (202502, 2)]


def test_percentile_is_equal_for_ties_and_zero_for_single_score(spark):
    scores = [
        ("a", 202501, 120),
        ("b", 202501, 100),
        ("c", 202501, 100),
        ("d", 202501, None),
        ("a", 202502, 80),
    ]
    classified_df = classify_scores(
        make_scorecard(spark, *((*row, 1) for row in scores))
    )
    assert values(classified_df, "yyyymm", "crm_id", "score_class", "percentile") == [
        (202501, "a", "EXCELENTE", 100),
        (202501, "b", "BOM", approx(100 / 3)),
        (202501, "c", "BOM", approx(100 / 3)),
        (202501, "d", "ABAIXO", 0),
        (202502, "a", "REGULAR", 0),
    ]


def test_ranks_skip_after_ties_and_person_with_null_achievement_is_still_scored(spark):
    people_df = make_df(
        spark,
        PEOPLE,
        [("a", "A", "1", "Senior"), ("b", "B", "2"), ("c", "C", "3"), ("d", "D", "4")],
    )
    units_df = make_df(
        spark, ORG_UNITS, [(1, "Unit", None, None, [("c", "2020-01-01", None)])]
    )
    scorecard_df = make_scorecard(
        spark,
        ("a", 202501, 90, 1),
        ("b", 202501, 90, 1),
        ("c", 202501, -5, 1),
        ("d", 202501, None, 1),
    )
    columns = ("crm_id", "place", "rank_team", "rank_overall", "rank_level")
    assert values(
        rank_people(scorecard_df, build_staff(people_df, units_df)), *columns
    ) == [
        ("a", "1/3", 1, 1, 1),
        ("b", "1/3", 1, 1, 1),
        ("c", "3/3", 1, 4, 3),
    ]


def test_timeseries_windows_use_rows_not_calendar_months(spark):
    scorecard_df = make_scorecard(
        spark,
        ("a", 202412, 1, 0),
        ("a", 202502, 1, 4),
        ("a", 202503, 1, None),
        ("a", 202504, 1, 4),
    )
    assert values(
        build_timeseries(scorecard_df),
        "yyyymm",
        "mean_3",
        "mom_pct",
        "trend",
        "history_rank",
    ) == [
        (202412, 0, None, None, 3),
        (202502, 2, None, "CRESCENTE", 1),
        (202503, 2, None, "ESTAVEL", None),
        (202504, 4, None, "CRESCENTE", 1),
    ]
    dashboard_df = build_dashboard(
        scorecard_df, make_df(spark, PEOPLE, [("a", "A", "1", None, "2025-01-31")])
    )
    assert values(
        dashboard_df,
        "tenure_months",
        "period_label",
        "realized_prev",
        "is_current_period",
    ) == [
        (-1, "Dezembro/2024", None, False),
        (1, "Fevereiro/2025", 0, False),
        (2, "Março/2025", 4, False),
        (3, "Abril/2025", None, True),
    ]
