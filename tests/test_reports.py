"""Test reports against hand-computed values. Each case covers a tie, a null or a boundary condition."""

from pytest import approx

from tests.building import values, write_input_tables
from tidebook.reports.adviser_flows import (
    adviser_flow_risk,
    adviser_league,
    flow_by_channel,
)
from tidebook.reports.client_base import cohort_retention
from tidebook.reports.client_flows import redemption_streaks
from tidebook.reports.holdings import (
    issuer_concentration,
    product_mix,
    top_external_clients,
)
from tidebook.reports.returns import client_return_ranking
from tidebook.reports.satisfaction import survey_response_report
from tidebook.reports.transfers import transfer_balance, transfer_paths


def make_cash_flow(
    client_id: int, flow_date: str, adviser_code: str, amount: int, channel: str = "ted"
) -> tuple:
    return client_id, flow_date, adviser_code, channel, 1 if amount > 0 else -1, amount


def position(
    client_id: int | None,
    adviser_code: str | None,
    net_value: object,
    custody: str = "house",
    **extra_fields,
) -> dict:
    base_fields = {
        "client_id": client_id,
        "adviser_code": adviser_code,
        "net_value": net_value,
    }
    return {**base_fields, "custody": custody, "as_of": "2025-06-30", **extra_fields}


def make_transfer(
    client_id: int,
    origin: str | None,
    destination: str | None,
    requested_on: str | None,
    transferred_on=None,
    status=" Concluido",
):
    return (
        client_id,
        "transferencia",
        transferred_on,
        destination,
        origin,
        requested_on,
        status,
    )


def test_top_external_clients_sums_positions_across_advisers_including_null(
    spark, tmp_path
):
    rows = [
        (1, "a", 40),
        (1, "b", 40),
        (1, None, 30),
        (2, "c", 100),
        (3, None, 100),
        (4, "c", 100),
        (None, "c", 999),
    ]
    data_dir = write_input_tables(
        tmp_path, holdings=[position(*row, "external") for row in rows]
    )
    actual = values(
        top_external_clients(spark, data_dir, places=3),
        "client_id",
        "adviser_code",
        "net_value",
    )
    assert actual == [(1, "a", 110), (2, "c", 100), (3, None, 100)]


def test_issuer_concentration_excludes_exposure_of_exactly_one_million(run):
    holdings = [
        position(1, "a", 1_000_000, issuer="X"),
        position(1, None, "1000005.0001", issuer="X"),
        position(None, None, -5, issuer="X"),
        position(1, "a", 9_000_000),
        position(1, "a", 9_000_000, issuer="Y", as_of="2025-05-31"),
    ]
    assert values(run(issuer_concentration, holdings=holdings)) == [
        (None, "X", 1, 1000000.0001)
    ]


def test_product_share_is_null_when_client_total_is_zero(run):
    holdings = [position(1, "a", 30, product="p", asset="x")] * 2 + [
        position(1, "a", 20),
        position(1, "a", None),
    ]
    holdings += [position(2, "a", 5, product="p"), position(2, "a", -5, product="q")]
    assert values(run(product_mix, holdings=holdings)) == [
        (1, None, 0, 20, 25),
        (1, "p", 1, 60, 75),
        (2, "p", 0, 5, None),
        (2, "q", 0, -5, None),
    ]


def test_adviser_league_keeps_ties_at_rank_20(run):
    amounts = [100] * 19 + [40, 40, 20]
    ranked_df = run(
        adviser_league,
        flow_ledger=[
            make_cash_flow(1, "2025-01-10", f"a{n}", a) for n, a in enumerate(amounts)
        ],
    )
    assert (
        values(ranked_df, "place", "inflow_share_pct") == [(1, 5)] * 19 + [(20, 2)] * 2
    )


def test_flow_risk_flags_over_three_negative_months_or_three_inactive_months(run):
    ledger = [
        make_cash_flow(1, f"2025-0{month}-15", "other", 1) for month in (1, 2, 3, 4)
    ]
    ledger += [
        make_cash_flow(1, f"2025-0{month}-01", code, -2)
        for code, months in (("3", "123"), ("4", "1234"))
        for month in months
    ]
    flagged_df = run(
        adviser_flow_risk,
        flow_ledger=ledger,
        people=[(f"P{code}", "Name", code) for code in "034"],
    )
    assert values(
        flagged_df,
        "adviser_code",
        "negative_sum",
        "is_draining",
        "last_as_of",
        "is_idle",
    ) == [
        ("0", 0, False, None, True),
        ("3", -6, False, "2025-03-15", True),
        ("4", -8, True, "2025-04-15", False),
    ]


def test_redemption_streak_spans_missing_months_but_resets_on_zero_net_flow(run):
    ledger = [make_cash_flow(9, f"2025-0{month}-20", "a", 1) for month in range(1, 6)]
    ledger += [make_cash_flow(1, f"2025-0{month}-01", "a", -1) for month in (1, 2, 5)]
    ledger += [
        make_cash_flow(2, f"2025-0{month}-01", "a", -1) for month in range(1, 6)
    ] + [make_cash_flow(2, "2025-03-02", "b", 1)]
    assert values(run(redemption_streaks, flow_ledger=ledger)) == [
        (1, "2025-01-20", "2025-05-20", 3, -3, True)
    ]


def test_flow_by_channel_uses_raw_amounts_and_computes_running_total(run):
    ledger = [make_cash_flow(1, "2025-01-31", "a", 10)] * 2 + [
        (2, "2025-02-01", "a", "ted", -1, 3),
        (2, "2025-02-01", "a", "ted", 0, 7),
    ]
    assert values(
        run(
            flow_by_channel,
            flow_ledger=[*ledger, make_cash_flow(1, "2025-02-01", "a", -4, "TED")],
        )
    ) == [
        ("TED", 202502, 1, 1, 0, -4, -4, -4),
        ("ted", 202501, 2, 1, 20, 0, 20, 20),
        ("ted", 202502, 2, 1, 0, 3, 3, 23),
    ]


def test_transfer_reports_count_inbound_and_outbound_and_build_paths(run):
    transfers = [
        make_transfer(1, "b", "a", "2025-01-10", "2025-01-08"),
        make_transfer(1, "a", "a", "2025-01-10"),
        make_transfer(1, None, "b", None),
        make_transfer(2, "", "a", "2025-01-31", status="pendente"),
        make_transfer(2, "", "a", "2025-01-31", "2025-02-06"),
    ]
    assert values(run(transfer_balance, account_moves=transfers)) == [
        ("a", 202501, 4, 1, 3, 1, 2, 75, 2),
        ("b", 202501, 0, 1, 0, 1, -1, None, None),
    ]
    assert values(run(transfer_paths, account_moves=transfers)) == [
        (1, 3, "2025-01-10", "2025-01-10", "->b, a->a, b->a")
    ]


def test_complaint_requires_detractor_remark_longer_than_ten_characters(run):
    def make_survey(
        survey_id: str, answered_on: str | None, score: float | None, remark: str | None
    ) -> list[dict]:
        send_record = {
            "survey_id": survey_id,
            "side": "send",
            "adviser_code": "a",
            "delivered_on": "2025-01-10",
        }
        return [
            send_record,
            {
                **send_record,
                "side": "answer",
                "answered_on": answered_on,
                "adviser_score": score,
                "remark": remark,
            },
        ]

    records = make_survey("1", "2025-01-09", 6.9, "x" * 11) + make_survey(
        "2", "2025-01-15", 0, "👍" * 10 + "  "
    )
    records += make_survey("3", None, 7, "x" * 11) + make_survey("4", None, 9, None)
    assert values(run(survey_response_report, survey_records=records)) == [
        ("a", 4, 2, 50, 2, -1, 5, -25, 1)
    ]


def test_cohort_retention_uses_last_snapshot_date_of_month(run):
    def make_snapshot(client_id: int, snap_date: str, is_active: bool | None) -> dict:
        return {
            "client_id": client_id,
            "snap_date": snap_date,
            "adviser_code": "a",
            "is_active": is_active,
        }

    snapshots = [
        make_snapshot(1, "2025-01-31", True),
        make_snapshot(2, "2025-01-31", None),
        make_snapshot(3, "2025-01-15", True),
    ]
    actual = values(
        run(
            cohort_retention,
            client_snapshots=[*snapshots, make_snapshot(1, "2025-03-03", True)],
        )
    )
    assert actual == [
        (202501, 202501, 3, 2, 1, 50, 0, None),
        (202503, 202501, 3, 1, 1, 100, 2, None),
    ]


def test_return_ranking_gives_ties_same_rank_and_ignores_null_restatements(run):
    reports = [
        (1, "2025-02-01", 2),
        (2, "2025-02-01", 9),
        (2, "2025-03-01", 2),
        (3, "2025-02-01", -1),
    ]
    reports += [(3, "2025-03-01", None), (4, "2025-02-01", None)]
    returns = [
        (client_id, day, 2025, 1, return_pct, "2025-04-01")
        for client_id, day, return_pct in reports
    ]
    ranked_df = run(client_return_ranking, monthly_returns=returns)
    assert values(ranked_df, "client_id", "place", "participants") == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 3),
    ]
