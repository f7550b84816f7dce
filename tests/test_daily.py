"""Tests for the daily run and drop zone streaming. The unrecognized and misnamed files are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq

from tests.building import make_file_lines_df, make_file_rows, values
from tests.comparison import connect_duckdb
from tidebook.cli import main
from tidebook.ingest.loader import FILE_AUDIT
from tidebook.plans.statements import build_statement
from tidebook.sources.drop_zone import write_deliveries
from tidebook.sources.landed import LANDED_TABLES
from tidebook.streaming.drop_zone import start_drop_zone_stream

# Per landed table: a predicate for the rows to retain, and the jobs whose output is appended with literal columns.
POST_INGEST_SOURCES = {
    "flow_ledger": ("false", {"ingest_flows": ""}),
    "account_moves": (
        "kind = 'transferencia'",
        {"ingest_account_events": "", "ingest_transfers": "'transferencia' AS kind"},
    ),
    "client_snapshots": ("true", {"ingest_snapshots": ""}),
    "client_register": ("true", {"ingest_register": ""}),
    "monthly_returns": ("true", {"ingest_returns": ""}),
    "holdings": (
        "true",
        {
            "ingest_positions": "'house' AS custody",
            "ingest_external_positions": "'external' AS custody",
        },
    ),
    "survey_records": (
        "true",
        {
            "ingest_survey_sends": "'send' AS side",
            "ingest_survey_answers": "'answer' AS side",
        },
    ),
}
EFFORT_HEADER = ["Ano/Mês", "Código AAI", "IEA final"]


def write_loaded_tables(data_dir: str, folder, before: date | None = None) -> str:
    """Write the landed tables after applying the ingest SQL to all files, or only those that arrived `before` a date."""
    with connect_duckdb(data_dir, before, "arrived_at") as connection:
        for table in LANDED_TABLES:
            retain_predicate, jobs = POST_INGEST_SOURCES.get(table.name, ("true", {}))
            subqueries = [f"FROM {table.name} WHERE {retain_predicate}"]
            subqueries += [
                f"SELECT *, {literal_columns} FROM ({build_statement(job)})"
                for job, literal_columns in jobs.items()
            ]
            landed_table = connection.table(table.name)
            cast_columns = ", ".join(
                f'try_cast("{name}" AS {data_type}) AS "{name}"'
                for name, data_type in zip(landed_table.columns, landed_table.types)
            )
            result = connection.sql(
                f"SELECT {cast_columns} FROM ({' UNION ALL BY NAME '.join(subqueries)})"
            )
            pq.write_table(result.to_arrow_table(), table.path(str(folder)))
    return str(folder)


def test_stream_loads_complete_multipart_delivery_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidebook.sources.drop_zone.LINES_PER_PART", 2)
    zone_dir = str(tmp_path / "zone")
    client_rows = [[str(client_id)] for client_id in range(10)]
    lines_df = make_file_lines_df(
        spark,
        make_file_rows(
            "transferencia_clientes_2025-07-01.csv",
            "2025-07-02",
            ["Código do Cliente"],
            *client_rows,
        ),
    )
    write_deliveries(
        make_file_lines_df(
            spark, make_file_rows("notes.txt", "2025-07-01", ["not a feed"])
        ),
        zone_dir,
    )
    query = start_drop_zone_stream(store, zone_dir, every=timedelta(milliseconds=100))
    try:
        for _ in range(2):
            write_deliveries(lines_df, zone_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read("transfers"), "client_id") == list(range(10))
    assert values(store.read(FILE_AUDIT), "status", "rows_read") == [
        ("bad_name", 0),
        ("loaded", 10),
    ]
