"""Tests for the CLI commands and their exit codes."""

import pytest

from tests.building import (
    make_file_lines_df,
    make_file_rows,
    values,
    write_input_tables,
)
from tidebook.cli import main
from tidebook.sources.drop_zone import write_deliveries
from tidebook.sources.store import Store


def test_ingest_loads_exports_and_rejected_file_fails_only_first_run(
    spark, store, tmp_path
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "iea_2025-07-31.csv").write_text(
        "Ano/Mês;Código AAI;IEA final\n202507;A7;0,5\n\nTotal\n", encoding="utf-8"
    )
    (exports_dir / "notes.txt").write_text("not a feed\n")
    command = [
        "ingest",
        "--data",
        write_input_tables(tmp_path),
        "--out",
        store.root,
        "--exports",
        str(exports_dir),
        "--delimiter",
        ";",
    ]
    assert [main(command, spark) for _ in range(2)] == [1, 0]
    assert values(
        Store(spark, store.root).read("adviser_effort"), "adviser_code", "effort"
    ) == [("7", 0.5)]


def test_drop_zone_ingest_loads_out_of_order_delivery(spark, store, tmp_path):
    zone_dir = str(tmp_path / "zone")
    command = [
        "ingest",
        "--data",
        write_input_tables(tmp_path),
        "--out",
        store.root,
        "--zone",
        zone_dir,
    ]
    for client_id, arrived_at in (("1", "2025-07-05"), ("2", "2025-07-02")):
        file_rows = make_file_rows(
            "o/t/transferencia_clientes_2025-07-01.csv",
            arrived_at,
            ["Código do Cliente"],
            [client_id],
        )
        write_deliveries(make_file_lines_df(spark, file_rows), zone_dir)
        assert main(command, spark) == 0
    assert values(Store(spark, store.root).read("transfers"), "client_id") == [1, 2]


def test_run_stores_job_result_and_show_prints_it(spark, store, tmp_path, capsys):
    data_dir = write_input_tables(tmp_path, people=[("P1", "Name", "7", "Senior")])
    assert (
        main(["run", "staff_by_level", "--data", data_dir, "--out", store.root], spark)
        == 0
    )
    capsys.readouterr()
    assert main(["show", "staff_by_level_result", "--out", store.root], spark) == 0
    assert "Senior" in capsys.readouterr().out
    assert main(["show", "no_such_table", "--out", store.root], spark) == 1


def test_merge_window_starting_mid_month_aggregates_full_month(spark, store, tmp_path):
    ledger_rows = [
        (1, day, "7", "ted", 1, 10)
        for day in ("2025-01-20", "2025-02-03", "2025-02-20", "2025-03-20")
    ]
    path_args = [
        "--data",
        write_input_tables(tmp_path, flow_ledger=ledger_rows),
        "--out",
        store.root,
    ]
    assert (
        main(
            [
                "merge",
                "adviser",
                "--start",
                "2025-02-15",
                "--end",
                "2025-03-10",
                *path_args,
            ],
            spark,
        )
        == 0
    )
    assert values(
        Store(spark, store.root).read("merged_net_flow_by_adviser"), "as_of", "inflow"
    ) == [("2025-02-20", 20)]
    assert main(["staleness", "adviser", *path_args], spark) == 1


def test_rejects_unknown_merge_mode():
    with pytest.raises(SystemExit):
        main(["merge", "adviser", "--mode", "PARTIAL", "--data", "in", "--out", "out"])
