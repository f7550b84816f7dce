"""Tests that files are ingested exactly once and every rejection is audited. The invalid files are synthetic."""

from tests.building import (
    make_file_lines_df,
    make_file_rows,
    values,
    write_input_tables,
)
from tidebook.ingest import feeds
from tidebook.ingest.feed_jobs import ingest_snapshots
from tidebook.ingest.loader import (
    FILE_AUDIT,
    load_feed,
    find_pending_files,
    start_table,
)
from tidebook.ingest.register import register_upsert
from tidebook.ingest.tables import feed_table
from tidebook.plans.run_log import RUN_LOG
from tidebook.sources.store import Store

FLOW_HEADER = [
    "Cód do Cliente",
    "Data",
    "Assessor",
    "Tipo de Captação",
    "Aux",
    "Captação",
]
TRANSFER_FILE = make_file_rows(
    "o/t/transferencia_clientes_2025-07-01.csv",
    "2025-07-02",
    ["Código do Cliente"],
    ["5"],
)


def make_flow_file(
    office: str, arrived_at: str, *flows: tuple[str, str]
) -> list[tuple]:
    lines = (["1", day, "20001", "TED", "C", amount] for day, amount in flows)
    return make_file_rows(
        f"{office}/captacao/captacao_2025-07-31.csv", arrived_at, FLOW_HEADER, *lines
    )


def load(store: Store, feed, *files: list[tuple]) -> None:
    lines_df = make_file_lines_df(store.spark, *files)
    load_feed(store, feed, lines_df, find_pending_files(store, lines_df))


def test_newer_delivery_overwrites_month_same_day_appends_and_older_is_ignored(
    store, tmp_path
):
    existing_rows = [
        {"flow_date": day, "amount": 1, "loaded_at": "2025-12-01"}
        for day in ("2025-05-09", "2025-06-09")
    ]
    start_table(
        store, feeds.FLOWS, write_input_tables(tmp_path, flow_ledger=existing_rows)
    )
    may_partition_dirs = store.folders("flow_ledger", ["202505"])
    load(
        store,
        feeds.FLOWS,
        make_flow_file(
            "a", "2025-08-01 06:00", ("30/06/2025", "2"), ("01/07/2025", "3")
        ),
    )
    load(
        store,
        feeds.FLOWS,
        make_flow_file("b", "2025-08-01 07:00", ("30/06/2025", "4")),
        make_flow_file("a", "2025-08-05", ("01/07/2025", "5")),
    )
    load(store, feeds.FLOWS, make_flow_file("c", "2025-08-03", ("01/07/2025", "6")))
    assert values(store.read("flow_ledger"), "amount") == [1, 2, 4, 5]
    assert store.folders("flow_ledger", ["202505"]) == may_partition_dirs


def test_snapshot_ingest_skips_existing_keys_counts_overflows_and_is_idempotent(
    spark, store, tmp_path
):
    lines = [
        ["Cliente", "Assessor", "Net Em M"],
        ["1", "20001", "5"],
        ["2", "20001", "1" * 13],
        ["2", "20001", "7"],
    ]
    data_dir = write_input_tables(
        tmp_path,
        client_snapshots=[
            {
                "client_id": 1,
                "snap_date": "2025-08-01",
                "adviser_code": "20001",
                "net_wealth": 9,
            }
        ],
        drop_files=make_file_rows(
            "o/f/positivador_acumulado.csv", "2025-08-01 06:00", *lines
        ),
    )
    assert values(
        ingest_snapshots(spark, data_dir, store.root), "client_id", "net_wealth"
    ) == [(2, None)]
    assert ingest_snapshots(spark, data_dir, store.root).isEmpty()
    final_store = Store(spark, store.root)
    assert values(final_store.read("client_snapshots"), "client_id", "net_wealth") == [
        (1, 9),
        (2, None),
    ]
    assert values(final_store.read(FILE_AUDIT), "rows_read", "values_nulled") == [
        (3, 1)
    ]


def test_rates_are_parsed_only_from_well_formed_json_arrays(spark):
    entry_template = '{"data": "0%d/07/2025", "valor": "0,05"}'
    payloads = [
        f"[{entry_template % 1}, 7, null, []]",
        entry_template % 2,
        f"[{entry_template % 3}] trailing",
        f"[{entry_template % 4},",
        "[]",
        None,
    ]
    files = (
        make_file_rows(f"cdi_2025-07-0{day}.json", "2025-08-01", [payload])
        for day, payload in enumerate(payloads, start=1)
    )
    assert values(
        feed_table(feeds.RATES, make_file_lines_df(spark, *files)),
        "rate_date",
        "rate_pct",
    ) == [("2025-07-01", 0.05)]


def test_register_upsert_is_idempotent(spark, store, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        client_register=[{"client_id": 1, "client_name": "Old"}, {"client_id": 3}],
        drop_files=make_file_rows(
            "rpa_clientes_2025-07-01.csv",
            "2025-07-02",
            ["client_id", "client_name"],
            ["1", "New"],
            ["2"],
        ),
    )
    first_run_df, second_run_df = (
        register_upsert(spark, data_dir, store.root) for _ in range(2)
    )
    assert values(first_run_df, "client_id", "action") == [
        (1, "update"),
        (2, "insert"),
        (3, "keep"),
    ]
    assert values(second_run_df, "action") == ["keep"] * 3
    assert values(first_run_df.drop("action")) == values(second_run_df.drop("action"))
    assert values(Store(spark, store.root).read(RUN_LOG), "counts.keep") == [1, 3]
