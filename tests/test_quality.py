"""Test data quality reports against hand-computed values. The data defects are synthetic."""

from tests.building import values
from tidebook.gold.summary import advisers_without_unit, reporting_table_summary
from tidebook.quality.monitoring import load_monitoring
from tidebook.quality.profiling import (
    column_profile,
    dangling_ids,
    duplicate_keys,
    unparseable_dates,
)
from tidebook.quality.reconciliation import flow_reconciliation
from tidebook.quality.wallet import wallet_share_excess, wealth_by_status_and_segment
from tidebook.scorecard.validation import validation_monitoring


def make_snapshot(
    client_id: int, snap_date: str, adviser_code: str = "7", **extra_fields
) -> dict:
    return {
        "client_id": client_id,
        "snap_date": snap_date,
        "adviser_code": adviser_code,
        **extra_fields,
    }


def test_detects_dangling_foreign_keys_across_input_tables(run):
    result_df = run(
        dangling_ids,
        people=[("P1", "Name", "7")],
        indicator_sheet=[(1, "2025-01-01", "net flow")],
        client_snapshots=[
            make_snapshot(1, "2025-01-01"),
            make_snapshot(1, "2025-01-02", "8"),
            make_snapshot(1, "2025-01-03", "8"),
        ],
        client_register=[{"client_id": 2, "adviser_code": "9"}, {"client_id": None}],
        monthly_returns=[{"client_id": 3}],
        account_moves=[
            {
                "client_id": 1,
                "kind": "transferencia",
                "adviser_code": "",
                "origin_code": "6",
            }
        ],
        goal_sheets=[
            {"crm_id": " p1", "indicator_code": "Net_Flow"},
            {"crm_id": "P2", "indicator_code": "OTHER"},
        ],
    )
    assert values(result_df.where("dangling_rows > 0")) == [
        ("account_moves", "origin_code", 1, 1),
        ("client_register", "adviser_code", 1, 1),
        ("client_register", "client_id", 1, 1),
        ("client_snapshots", "adviser_code", 2, 1),
        ("goal_sheets", "crm_id", 1, 1),
        ("goal_sheets", "indicator_code", 1, 1),
        ("monthly_returns", "client_id", 1, 1),
    ]


def test_adviser_table_summaries_include_net_flow(run):
    tables = {
        "flow_ledger": [
            (1, day, code, "ted", 1, 5)
            for day in ("2025-01-10", "2025-03-10")
            for code in "78"
        ],
        "people": [("P1", "Name", "7")],
        "org_units": [(1, "Unit", None, None, [("P1", "2024-01-01", "2025-01-10")])],
    }
    assert values(run(reporting_table_summary, **tables)) == [
        ("net_flow_by_adviser", 202501, 2, 2, 1),
        ("net_flow_by_adviser", 202503, 2, 2, 2),
    ]
    assert values(run(advisers_without_unit, **tables).drop("table_name")) == [
        ("7", "P1", "Name", 1, 202503, 202503),
        ("8", None, None, 2, 202501, 202503),
    ]


def test_reconciliation_flags_month_with_only_redemptions(run):
    ledger = [
        (1, "2025-01-31", "7", "ted", 1, 5),
        (2, "2025-01-01", "7", "ted", -1, -2),
        (1, "2025-02-01", "7", "ted", -1, -1),
    ]
    result_df = run(
        flow_reconciliation,
        flow_ledger=ledger,
        client_snapshots=[make_snapshot(1, "2025-01-15")],
    )
    assert values(result_df.where("yyyymm BETWEEN 202501 AND 202503")) == [
        (202501, 2, 1, 2, 3, 3, 3, "ok"),
        (202502, 1, 0, 0, -1, 0, 0, "mismatch"),
        (202503, 0, 0, 0, 0, 0, 0, "no_data"),
    ]


def test_load_monitoring_groups_by_clock_hour(run):
    load_times = (
        "2025-01-05 09:00:00",
        "2025-01-05 09:59:59.900",
        "2025-01-05 10:00:00",
        None,
    )
    snapshots = [
        make_snapshot(1, f"2025-01-0{day}", loaded_at=time)
        for day, time in enumerate(load_times, start=1)
    ]
    assert values(
        run(load_monitoring, client_snapshots=snapshots).drop("table_name", "load_hour")
    ) == [
        (1, 1, "2025-01-03", "2025-01-03", 0, True),
        (2, 1, "2025-01-01", "2025-01-02", 3599, False),
    ]


def test_profiling_distinguishes_exact_duplicates_from_versions_and_nulls_from_blanks(
    run,
):
    register = [
        {"client_id": client_id, "phone": phone}
        for client_id, phone in [(1, None), (1, None), (2, " "), (2, "a")]
    ]
    register += [{"client_id": None, "phone": "A"}] * 4
    assert values(run(duplicate_keys, client_register=register).drop("table_name")) == [
        (["1"], 2, 1),
        (["2"], 2, 2),
    ]
    phone_profile_df = run(column_profile, client_register=register).where(
        "column_name = 'phone'"
    )
    assert values(phone_profile_df) == [("client_register", "phone", 8, 3, 2, 1, 25)]


def test_unparseable_dates_ignores_nulls_and_blanks(run):
    raw_dates = (" 2024-02-29 ", "2025-02-29", "  ", None, "2025-02-29", "01/02/2025")
    result_df = run(
        unparseable_dates,
        goal_sheets=[
            {"row_id": i, "valid_to": value} for i, value in enumerate(raw_dates)
        ],
    )
    assert values(result_df) == [
        ("valid_to", "01/02/2025", 1, 5),
        ("valid_to", "2025-02-29", 2, 1),
    ]


def test_wallet_share_excess_excludes_100_percent_and_breaks_ties_by_lowest_id(run):
    wealth = {
        **dict.fromkeys(range(101), 200),
        500: "100.004",
        501: "100.005",
        502: None,
    }
    result_df = run(
        wallet_share_excess,
        client_snapshots=[
            make_snapshot(client_id, "2025-01-31", net_wealth=amount)
            for client_id, amount in wealth.items()
        ],
        client_register=[
            {"client_id": client_id, "declared_total": 100} for client_id in wealth
        ],
    )
    assert values(result_df, "client_id", "is_worst") == [
        *((n, n < 100) for n in range(101)),
        (501, False),
    ]


def test_segment_breakdown_uses_only_latest_snapshot_date(run):
    snapshots = [
        make_snapshot(1, day, is_active=True, net_wealth=25, declared_wealth=100)
        for day in ("2025-01-15", "2025-01-31")
    ]
    register = [
        {"client_id": client_id, "tax_id": "1/2", "segment": name}
        for client_id, name in ((1, " Ação"), (2, "AÇÃO "))
    ]
    result_df = run(
        wealth_by_status_and_segment,
        client_snapshots=[*snapshots, make_snapshot(2, "2025-01-31")],
        client_register=register,
    )
    assert values(result_df) == [
        ("company_segment", "2025-01-31", "ação", 2, 25, 25),
        ("status", "2025-01-15", "ativo", 1, 25, 25),
        ("status", "2025-01-31", "ativo", 1, 25, 25),
        ("status", "2025-01-31", "inativo", 1, 0, None),
    ]


def test_validation_mode_stats_use_30_full_day_lookback(run):
    def make_log_entry(
        processing_type: str, start_time: str, status: str, duration: int | None
    ) -> dict:
        return {
            "processing_type": processing_type,
            "start_time": start_time,
            "status": status,
            "duration_seconds": duration,
        }

    log_entries = [
        make_log_entry("VALIDATION_FULL", "2025-06-14 23:59:59", "RUNNING", None),
        make_log_entry(" validation_full", "2025-06-15 00:00:00", "Success ", -1),
        make_log_entry("VALIDATION_FULL", "2025-06-15 08:00:00", "error", 4),
        make_log_entry("FULL", "2025-06-15 08:00:00", "SUCCESS", 99),
    ]
    assert values(run(validation_monitoring, processing_log=log_entries)) == [
        ("day", "2025-06-14", None, 1, 0, 0, 0, None, None, None),
        ("day", "2025-06-15", None, 2, 1, 0, 1, 1.5, -1, 4),
        ("mode", None, "VALIDATION_FULL", 2, 1, 0, 1, 1.5, -1, 4),
    ]
