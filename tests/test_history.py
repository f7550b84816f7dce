"""Tests for publication history, the goal change log and row-level security. All people and figures are synthetic."""

from datetime import date, datetime

import pytest

from tests.awkward import write_edge_case_dataset
from tests.building import crashing_on, logged_in_as, values, write_input_tables
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tidebook.cli import main
from tidebook.goals.change_log import (
    GOAL_CHANGES,
    GOAL_VALUES,
    goal_change_log,
    get_goals_as_of,
    log_changes,
)
from tidebook.plans.catalog import Catalog
from tidebook.plans.inputs import load
from tidebook.plans.run_log import RUN_LOG
from tidebook.plans.statements import build_statement
from tidebook.scorecard.close import (
    PAST_CLOSES,
    PUBLISHED_CARD,
    PeriodClose,
    published_scorecard_history,
    scorecard_close,
)
from tidebook.scorecard.history import (
    CARD_VERSIONS,
    CLOSE_DECISIONS,
    read_published_as_of,
    build_score_history,
)
from tidebook.scorecard.secured import (
    VIEWS,
    register_secured_views,
    publish_access_rules,
)
from tidebook.scorecard.validation import validation_monitoring
from tidebook.silver.staff import STAFF
from tidebook.sources.landed import ORG_UNITS
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

CLOSES = (
    PeriodClose(date(2025, 2, 5)),
    PeriodClose(date(2025, 3, 5)),
    PeriodClose(date(2025, 3, 20), "Checked by hand"),
)


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory) -> tuple[str, Store]:
    """Run three closes, restarting the second after a crash.

    A row that arrives after the first close makes P2's January score implausible.
    """
    sheet_rows = []
    for crm_id in ("P1", "P2"):
        goal_key = {"crm_id": crm_id, "indicator_code": "NET"}
        assignment = {
            "indicator_type": "CARD",
            "weight": "100",
            "valid_from": "2025-01-01",
        }
        sheet_rows.append({**goal_key, **assignment, "sheet": "assignments"})
        sheet_rows += [
            {
                **goal_key,
                "sheet": "targets",
                "period_start": f"2025-{month:02}-01",
                "target_value": "100",
            }
            for month in range(1, 13)
        ]
    flows = [
        ("1", 1, 80, 1),
        ("2", 1, 90, 1),
        ("2", 1, 500, 3),
        ("1", 2, 70, 2),
        ("2", 2, 60, 2),
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("landed"),
        people=[("P1", "Name", "1"), ("P2", "Name", "2"), ("BOSS",), ("LEAD",)],
        org_units=[
            (1, "Firm", None, "BOSS", [("P2", "2020-01-01", None)]),
            (2, "Region", 1, "LEAD", [("P2", "2019-01-01", "2019-12-31")]),
            (3, "Office", 2, None, [("P1", "2020-01-01", None)]),
        ],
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
            {**row, "row_id": row_id} for row_id, row in enumerate(sheet_rows)
        ],
        flow_ledger=[
            (
                1,
                f"2025-0{month}-01",
                adviser_code,
                "ted",
                1,
                amount,
                f"2025-0{load_month}-02",
            )
            for adviser_code, month, amount, load_month in flows
        ],
    )
    root = str(tmp_path_factory.mktemp("store"))
    with crashing_on(CARD_VERSIONS, after_writes=1):
        published_scorecard_history(spark, data_dir, root, CLOSES)
    published_scorecard_history(spark, data_dir, root, CLOSES)
    publish_access_rules(
        Store(spark, root), *load(spark, data_dir, None, STAFF, ORG_UNITS)
    )
    return data_dir, Store(spark, root)


def test_blocked_month_is_unchanged_until_override_publishes_it(closed):
    first, second, third = (str(close.closed_on) for close in CLOSES)
    assert values(build_score_history(closed[1])) == [
        (first, 202501, "P1", 0, True, 80, None, 80, None, "new", first, third),
        (first, 202501, "P2", 0, True, 90, None, 90, None, "new", first, third),
        (second, 202501, "P1", 1, False, 80, 80, 80, 0, "held", first, third),
        (second, 202501, "P2", 1, False, 590, 90, 90, 0, "held", first, third),
        (second, 202502, "P1", 0, True, 70, None, 70, None, "new", second, third),
        (second, 202502, "P2", 0, True, 60, None, 60, None, "new", second, third),
        (third, 202501, "P1", 1, True, 80, 80, 80, 0, "same", third, None),
        (third, 202501, "P2", 1, True, 590, 90, 590, 500, "changed", third, None),
        (third, 202502, "P1", 0, True, 70, 70, 70, 0, "same", third, None),
        (third, 202502, "P2", 0, True, 60, 60, 60, 0, "same", third, None),
    ]


def test_scorecard_supports_point_in_time_reads(closed):
    def get_scores_as_of(month: int, day: int) -> list:
        return values(
            read_published_as_of(closed[1], date(2025, month, day)), "weighted"
        )

    assert [
        get_scores_as_of(2, 4),
        get_scores_as_of(2, 5),
        get_scores_as_of(3, 19),
        get_scores_as_of(3, 20),
    ] == [[], [80, 90], [60, 70, 80, 90], [60, 70, 80, 590]]


def test_closes_are_logged_and_cannot_be_repeated_or_backdated(spark, closed):
    data_dir, store = closed
    assert values(store.read(RUN_LOG).where("step = 'override'"), "message") == [
        "Checked by hand"
    ]
    assert (
        sum(
            values(
                validation_monitoring(spark, data_dir, store.root).where(
                    "scope = 'day'"
                ),
                "validations",
            )
        )
        == 3
    )
    rerun_command = [
        "close",
        "--data",
        data_dir,
        "--out",
        store.root,
        "--closed-on",
        "2025-03-20",
        "--override",
        "Once more",
    ]
    assert main(rerun_command, spark) == 1
    assert Store(spark, store.root).folders(CARD_VERSIONS) == store.folders(
        CARD_VERSIONS
    )
    assert (
        values(Store(spark, store.root).read(CLOSE_DECISIONS), "closed_by")
        == [spark.sparkContext.sparkUser()] * 5
    )
    with pytest.raises(ValueError, match="never rewritten"):
        scorecard_close(spark, data_dir, store.root, closed_on=date(2025, 3, 6))


def test_secured_views_filter_published_scorecard_by_session_user(spark, closed):
    def get_visible_ids(user: str, view: str) -> list[str]:
        with logged_in_as(spark, user):
            return values(spark.sql(f"SELECT DISTINCT crm_id FROM {view}"))

    register_secured_views(closed[1], PUBLISHED_CARD)
    assert [view for view in VIEWS if get_visible_ids("P2", view) == ["P2"]] == [
        "scorecard_ranking",
        "scorecard_dashboard",
    ]
    expected_by_user = {
        "BOSS": ["P1", "P2"],
        "LEAD": ["P1"],
        "P1": [],
        "boss": [],
        "stranger": [],
    }
    assert {
        user: get_visible_ids(user, "scorecard_score") for user in expected_by_user
    } == expected_by_user
    with logged_in_as(spark, "P1"):
        assert values(spark.sql("SELECT yyyymm, place FROM scorecard_ranking")) == [
            (202501, "2/2"),
            (202502, "1/2"),
        ]


@pytest.mark.sweep
def test_past_closes_match_reference_sql_on_point_in_time_inputs(spark, small_data):
    expected = []
    for closed_on, override in PAST_CLOSES:
        with connect_duckdb(small_data, before=closed_on) as connection:
            # The reference SQL hardcodes the latest formulas, but two indicators had different earlier definitions.
            indicators = connection.sql(build_statement("indicator_dim_merge")).select(
                "indicator_code, aggregation, formula"
            )
            definitions_by_code = {
                code: definition for code, *definition in indicators.fetchall()
            }
            query = f"""SELECT DATE '{closed_on}', yyyymm, crm_id, exit_code, exit_code <> 1 OR {bool(override)},
                           coalesce(sum(fixed.weighted), 0)::DECIMAL(15, 2)
                    FROM ({build_statement("scorecard_autofix")}) fixed JOIN ({build_statement("scorecard_close")}) USING (yyyymm)
                    JOIN ({build_statement("scorecard")}) USING (crm_id, indicator_code, yyyymm)
                    WHERE NOT has_error AND yyyymm < {closed_on:%Y%m}
                    GROUP BY yyyymm, crm_id, exit_code HAVING sum(fixed.weight) >= 99"""
            query = query.replace(
                "net_wealth > 300000",
                definitions_by_code["BIG_CLIENTS"][1].partition("WHERE ")[2],
            )
            query = query.replace(
                "max(amount)", f"{definitions_by_code['TOP_TICKET'][0]}(amount)"
            )
            expected += connection.sql(query).fetchall()
    scored_df = published_scorecard_history(spark, small_data).where(
        "score IS NOT NULL"
    )
    assert_same_rows((row[:6] for row in scored_df.collect()), expected)


def test_goal_change_log_is_consistent_across_users_and_reruns(
    spark, tiny_data, store, tmp_path
):
    (tmp_path / "awkward").mkdir()
    data_dir = write_edge_case_dataset(tiny_data, tmp_path / "awkward", seed=3)
    cutoff = datetime(2024, 3, 1)
    goal_values_df = checkpoint(Catalog(spark, data_dir)[GOAL_VALUES])
    with logged_in_as(spark, "early"):
        log_changes(store, goal_values_df.where(f"valid_from <= '{cutoff}'"))
    with crashing_on(GOAL_CHANGES):
        log_changes(store, goal_values_df)
    with logged_in_as(spark, "late"):
        log_changes(store, goal_values_df)
    change_log_df = goal_change_log(spark, data_dir, store.root)
    assert_matches_sql(
        change_log_df.drop("changed_by"), build_statement("goal_versions"), data_dir
    )
    authors_df = change_log_df.selectExpr(
        f"valid_from > '{cutoff}'", "changed_by"
    ).distinct()
    assert values(authors_df) == [(False, "early"), (True, "late")]
    valid_at_cutoff_df = change_log_df.where(
        f"table_name = 'assignments' AND valid_from <= '{cutoff}' AND nvl(valid_to > '{cutoff}', true)"
    )
    weights_df = get_goals_as_of(store, cutoff).where("table_name = 'assignments'")
    assert (
        values(weights_df, "followed.weight")
        == values(valid_at_cutoff_df.selectExpr("new_values[0]"))
        != []
    )
