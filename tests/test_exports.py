"""Tests for reading raw exports and watching their folder. All files, including the malformed ones, are synthetic."""

import csv
import io
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import session_settings, values
from tidebook.ingest.export_folder import ExportFolder, load_free_text
from tidebook.ingest.loader import FILE_AUDIT
from tidebook.sources.exports import read_exports
from tidebook.streaming.exports import ExportWatcher

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ";",
    ";",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    " ",
    "é",
    "\x85",
    ",",
    "\\",
    '15"',
]


@pytest.fixture
def exports(tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


def write_transfer_file(
    folder: Path, day: int, *client_ids: int, modified: int | None = None
) -> None:
    path = folder / f"transferencia_clientes_2025-07-{day:02}.csv"
    path.write_text(
        "\n".join(["Código do Cliente", *map(str, client_ids)]), encoding="utf-8"
    )
    if modified is not None:
        os.utime(path, (modified, modified))


def reference_parse_csv(text: str) -> list[tuple]:
    """Parse CSV text into numbered records, or return a single null record if it ends in an unterminated quote."""

    def parse_records(content: str) -> list[list[str]]:
        return list(csv.reader(io.StringIO(content, newline=""), delimiter=";"))

    return (
        list(enumerate(parse_records(text), start=1))
        if parse_records(f"{text}\nend")[-1] == ["end"]
        else [(None, None)]
    )


@pytest.mark.parametrize(
    "encoding, split_bytes", [("utf-8", "128m"), ("utf-8", "5"), ("latin-1", "16")]
)
def test_random_text_matches_python_csv_reader_at_any_split_size(
    spark, exports, encoding, split_bytes
):
    rng = random.Random(split_bytes)
    file_count = 60 if split_bytes == "128m" else 20
    texts = {
        f"[{n}]*.csv": "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 40)))
        for n in range(file_count)
    }
    for name, text in texts.items():
        (exports / name).write_bytes(text.encode(encoding))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = values(
            read_exports(spark, str(exports), ";", encoding),
            "file_path",
            "line_no",
            "cells",
        )
    actual = [
        (name, line_no, cells and [cell or "" for cell in cells])
        for name, line_no, cells in lines
    ]
    assert actual == [
        (name, *line)
        for name in sorted(texts)
        for line in reference_parse_csv(texts[name])
    ]


def test_preserves_free_text_and_audits_each_file_once(store, exports):
    long_remark = 'a "b";\r\n' * 30_000
    escaped_remark = long_remark.replace('"', '""')
    (exports / "a.csv").write_bytes(
        f'\ufeffid;remark\n1;a 15" screen\n2; x \n;\n4;24"\n5;"{escaped_remark}"\n'.encode()
    )
    (exports / "b.csv").write_bytes("id;remark\n6;não\n".encode("latin-1"))
    (exports / "c.csv").write_text("")
    for _ in range(2):
        loaded_df = load_free_text(
            store, ExportFolder(str(exports), ";"), "comments", ["remark", "id"]
        )
    assert values(loaded_df, "line_no", "remark") == list(
        enumerate(['a 15" screen', " x ", None, '24"', long_remark], 2)
    )
    assert values(store.read(FILE_AUDIT), "file_path", "status", "rows_read") == [
        ("a.csv", "loaded", 5),
        ("b.csv", "unreadable", 0),
        ("c.csv", "empty", 0),
    ]


def test_watcher_loads_export_only_after_minimum_file_age(spark, store, exports):
    def wait_for(condition) -> None:
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline and not watcher_future.done()
            time.sleep(0.1)

    watcher = ExportWatcher(
        store, ExportFolder(str(exports)), settled_for=timedelta(minutes=5)
    )
    with ThreadPoolExecutor(1) as pool:
        watcher_future = pool.submit(watcher.follow, timedelta(milliseconds=100))
        try:
            write_transfer_file(exports, 1, 1)
            wait_for(Path(store.root, "_progress/exports/offsets/0").exists)
            time.sleep(2)
            assert FILE_AUDIT not in store
            write_transfer_file(exports, 1, 1, 2, modified=0)
            wait_for(Path(store.root, "_progress/exports/commits/0").exists)
        finally:
            watcher.stop.set()
        watcher_future.result()
    assert values(store.read("transfers"), "client_id") == [1, 2]
