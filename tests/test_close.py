"""Tests that the monthly close publishes each month independently and reprocesses only the requested scope."""

from tests.building import values, write_input_tables
from tidebook.cli import main
from tidebook.plans.run_log import RUN_LOG
from tidebook.scorecard.close import CLOSE_FINDINGS, PUBLISHED_CARD, scorecard_close
from tidebook.scorecard.validation import CORRECTIONS
from tidebook.sources.store import Store


def landed(folder, amount: int, february_amount: int) -> str:
    """Write first-quarter input tables for two people, each assigned one indicator with weight 50 and target 100."""
    sheet_rows = []
    for crm_id in ("P1", "P2"):
        goal_key = {"crm_id": crm_id, "indicator_code": "NET"}
        validity = {"valid_from": "2025-01-01", "valid_to": "2025-03-31"}
        sheet_rows.append(
            {
                **goal_key,
                **validity,
                "sheet": "assignments",
                "indicator_type": "CARD",
                "weight": "50",
            }
        )
        sheet_rows += [
            {
                **goal_key,
                "sheet": "targets",
                "period_start": f"2025-{month:02d}-01",
                "target_value": "100",
            }
            for month in range(1, 13)
        ]
    return write_input_tables(
        folder,
        people=[("P1", "Name", "1"), ("P2", "Name", "2")],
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
                f"2025-0{month}-05",
                adviser_code,
                "ted",
                1,
                february_amount if month == 2 else amount,
            )
            for month in (1, 2, 3)
            for adviser_code in "12"
        ],
    )


def test_blocked_month_keeps_published_scorecard_and_can_be_reprocessed_per_person(
    spark, store, tmp_path
):
    def read_published_scores() -> list[tuple]:
        return values(
            Store(spark, store.root).read(PUBLISHED_CARD),
            "yyyymm",
            "crm_id",
            "weighted",
        )

    summary_df = scorecard_close(spark, landed(tmp_path / "first", 80, 80), store.root)
    assert values(summary_df) == [
        (month, 2, 2, 0, 2, 2, 0, 0, 0, True) for month in (202501, 202502, 202503)
    ]
    first_run_store = Store(spark, store.root)
    assert (
        values(first_run_store.read(CLOSE_FINDINGS), "check_id", "is_fixed")
        == [("V02", True)] * 6
    )
    assert (
        values(first_run_store.read(CORRECTIONS), "old_weight", "weight")
        == [(50, 100)] * 6
    )
    assert values(first_run_store.read(RUN_LOG), "step", "status") == [
        ("calculation", "SUCCESS"),
        ("validation", "SUCCESS"),
    ]

    assert (
        main(
            [
                "close",
                "--data",
                landed(tmp_path / "implausible", 90, 501),
                "--out",
                store.root,
            ],
            spark,
        )
        == 1
    )
    assert [weighted for _, _, weighted in read_published_scores()] == [
        90,
        90,
        80,
        80,
        90,
        90,
    ]

    corrected_dir = landed(tmp_path / "mended", 70, 301)
    for crm_id, expected in (("P1", (1, 1, 1, False)), ("P2", (0, 2, 2, True))):
        summary_df = scorecard_close(
            spark, corrected_dir, store.root, month=202502, person=crm_id
        )
        assert values(
            summary_df, "errors_left", "warnings_left", "exit_code", "is_published"
        ) == [expected]
    assert [weighted for _, _, weighted in read_published_scores()] == [
        90,
        90,
        301,
        301,
        90,
        90,
    ]
