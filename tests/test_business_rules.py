"""Tests for error-prone business rules in the silver and gold tables, using minimal inputs."""

from datetime import date

import pytest

from tests.building import make_df, values, write_input_tables
from tidebook.gold.net_flow import NET_FLOW_BY_ADVISER, NET_FLOW_BY_CLIENT
from tidebook.plans.catalog import Catalog
from tidebook.silver.flows import GROSS_INFLOWS, REDEMPTIONS
from tidebook.silver.returns import build_compounded_returns
from tidebook.silver.surveys import build_survey_fact
from tidebook.sources.landed import CLIENT_SNAPSHOTS, MONTHLY_RETURNS, SURVEY_RECORDS


def test_transfers_are_valued_at_correct_snapshot(spark, tmp_path):
    def make_snapshot(snap_date, adviser_code, net_wealth):
        return {
            "client_id": 1,
            "snap_date": snap_date,
            "adviser_code": adviser_code,
            "net_wealth": net_wealth,
            "signup_date": "2024-01-01",
        }

    def make_transfer(transfer_date, destination, origin):
        return (
            1,
            "transferencia",
            transfer_date,
            destination,
            origin,
            None,
            " Concluido",
        )

    data_dir = write_input_tables(
        tmp_path,
        client_snapshots=[
            make_snapshot("2024-02-15", "7", "100.005"),
            make_snapshot("2024-03-15", "8", 999),
            make_snapshot("2024-03-15", "7", 200),
            make_snapshot("2024-04-15", "7", None),
        ],
        account_moves=[
            make_transfer("2024-01-31", "7", "9"),
            make_transfer("2024-02-01", "7", "9"),
            make_transfer("2024-02-16", "7", ""),
            make_transfer("2024-03-15", None, "7"),
            make_transfer("2024-04-20", "", "7"),
        ],
    )
    inflows_df, redemptions_df = Catalog(spark, data_dir).get_all(
        GROSS_INFLOWS, REDEMPTIONS
    )
    assert values(inflows_df, "transfer_type", "total_amount") == [
        ("nova conta", 100.01),
        ("transferencia de escritorio", 200),
    ]
    assert values(redemptions_df, "flow_date", "total_amount") == [("2024-03-15", -200)]


def test_month_without_inflow_is_excluded_from_report_but_kept_in_client_history(
    spark, tmp_path
):
    ledger_rows = [
        (1, "2024-01-10", "7", "ted", 1, 50),
        (1, "2024-01-20", "7", "ted", -1, -20),
        (1, "2024-02-05", "7", "ted", -1, -5),
    ]
    catalog = Catalog(spark, write_input_tables(tmp_path, flow_ledger=ledger_rows))
    by_adviser_df, by_client_df = catalog.get_all(
        NET_FLOW_BY_ADVISER, NET_FLOW_BY_CLIENT
    )
    assert values(
        by_adviser_df, "as_of", "net_flow", "clients_both", "adviser_status"
    ) == [("2024-01-10", 30, 1, "Não definido")]
    assert values(by_client_df, "as_of", "last_redemption") == [
        ("2024-01-10", "2024-02-05")
    ]


def test_return_windows_are_row_based_and_handle_total_loss(spark):
    monthly_returns = [(2024, 11, 10), (2025, 1, None), (2025, 3, 10), (2025, 4, -150)]
    returns_df = make_df(
        spark,
        MONTHLY_RETURNS,
        [
            (1, "2025-05-01", *monthly_return, "2025-05-02")
            for monthly_return in monthly_returns
        ],
    )
    rows_by_month = {
        row.yyyymm: row for row in build_compounded_returns(returns_df).collect()
    }
    assert (rows_by_month[202501].r_qtd, rows_by_month[202501].r_3m) == (
        None,
        pytest.approx(0.1),
    )
    assert (rows_by_month[202503].r_qtd, rows_by_month[202503].r_ytd) == (
        pytest.approx(0.21),
        pytest.approx(0.1),
    )
    assert rows_by_month[202504].r_ytd == pytest.approx(-1.55)


def test_survey_fact_keeps_latest_answer_and_fills_nulls_from_send_record(spark):
    records = [
        {"survey_id": "s", "side": "send", "client_id": 1, "adviser_code": "7"},
        {
            "survey_id": "s",
            "side": "answer",
            "client_id": 2,
            "adviser_score": 10,
            "remark": "older",
        },
        {
            "survey_id": "s",
            "side": "answer",
            "adviser_code": "8",
            "adviser_score": -1,
            "loaded_at": "2025-02-01",
        },
    ]
    survey_df = build_survey_fact(make_df(spark, SURVEY_RECORDS, records))
    assert values(
        survey_df, "client_id", "adviser_code", "adviser_class", "remark"
    ) == [(1, "8", None, None)]
