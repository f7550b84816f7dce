"""Check that streams produce the same tables regardless of batch boundaries, restarts and replayed batches."""

from tests.building import (
    crashing_on,
    make_file_lines_df,
    make_file_rows,
    make_df,
    values,
)
from tests.comparison import assert_matches_sql
from tidebook.plans.statements import build_statement
from tidebook.sources.landed import SURVEY_RECORDS
from tidebook.sources.store import Store
from tidebook.streaming.flow_files import apply_flow_files
from tidebook.streaming.monthly_flows import MONTHLY_CASH, stream_monthly_flows
from tidebook.streaming.runtime import UpsertSink
from tidebook.streaming.survey_state import SURVEY_STATE, update_survey_state


def test_monthly_totals_recover_from_crash_in_second_batch(spark, tiny_data, store):
    with crashing_on(MONTHLY_CASH, after_writes=1):
        stream_monthly_flows(spark, tiny_data, store.root, waves=4)
    assert Store(spark, store.root).note(f"{MONTHLY_CASH}.last_batch") == 0

    totals_df = stream_monthly_flows(spark, tiny_data, store.root, waves=4)
    assert_matches_sql(totals_df, build_statement("stream_monthly_flows"), tiny_data)
    assert Store(spark, store.root).note(f"{MONTHLY_CASH}.last_batch") == 3


def test_late_arriving_export_does_not_overwrite_newer_record(spark, store, tmp_path):
    newer_answer = {
        "survey_id": "s",
        "side": "answer",
        "adviser_score": 9,
        "loaded_at": "2025-03-01",
    }
    older_answer = {"survey_id": "s", "side": "answer", "adviser_score": 10}
    send_record = {"survey_id": "s", "side": "send", "client_id": 4}
    for batch in ([newer_answer], [older_answer, send_record, send_record]):
        make_df(spark, SURVEY_RECORDS, batch).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        update_survey_state(store, str(tmp_path / "inbox"))
    assert values(store.read(SURVEY_STATE), "client_id", "adviser_score") == [(4, 9)]


def test_upsert_sink_skips_already_applied_batch(spark, store):
    sink = UpsertSink(store, "latest", ("id",), partition="id % 2")
    for batch_id, rows in (
        (0, [(1, "a"), (2, "a"), (3, "a")]),
        (1, [(1, "b")]),
        (0, [(1, "a")]),
    ):
        sink(make_df(spark, "id int, value string", rows), batch_id)
    assert values(store.read("latest")) == [(1, "b"), (2, "a"), (3, "a")]


def test_survey_moves_to_earliest_month_partition_without_rewriting_others_or_using_state_store(
    spark, store, tmp_path
):
    def make_send_record(survey_id: str, day: str) -> dict:
        return {"survey_id": survey_id, "side": "send", "status": day, "loaded_at": day}

    march_folders = []
    for batch in (
        [make_send_record("a", "2025-02-01"), make_send_record("b", "2025-03-01")],
        [make_send_record("a", "2020-01-01")],
    ):
        make_df(spark, SURVEY_RECORDS, batch).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        update_survey_state(store, str(tmp_path / "inbox"))
        march_folders.append(store.folders(SURVEY_STATE, ["202503"]))
    assert values(store.read(SURVEY_STATE), "survey_id", "status") == [
        ("a", "2025-02-01"),
        ("b", "2025-03-01"),
    ]
    assert (
        store.partitions(SURVEY_STATE) == ["202001", "202503"]
        and march_folders[0] == march_folders[1]
    )
    assert not list((tmp_path / "store" / "_progress").glob("*/state"))


def test_redelivered_flow_file_is_applied_once(spark, store):
    header = [
        "Cód do Cliente",
        "Data",
        "Assessor",
        "Tipo de Captação",
        "Aux",
        "Captação",
    ]
    flow_row = ["1", "01/07/2025", "7", "TED", "C", "5"]
    file_rows = make_file_rows(
        "captacao_2025-07-31.csv", "2025-08-01", header, flow_row, flow_row
    )
    apply_flow_files(store, make_file_lines_df(spark, file_rows, file_rows))
    apply_flow_files(store, make_file_lines_df(spark, file_rows))
    assert values(store.read("flow_ledger"), "amount") == [5, 5]
