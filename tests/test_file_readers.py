"""Round-trip tests for the file readers and writers. The corrupt files and unusual names are synthetic."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import make_file_lines_df, make_file_rows, session_settings, values
from tidebook.ingest.extracts import inventory, restore_landing_zone
from tidebook.ingest.sheets import parse_fixed_width_rows
from tidebook.sources.drop_zone import (
    FILE_COLUMNS,
    write_deliveries,
    list_deliveries,
    read_drop_zone,
)
from tidebook.sources.exports import read_exports

CELLS = [
    "",
    " ",
    "ação 👍",
    'a "quoted" word',
    "two\nlines",
    "\n\n",
    "a,b;c",
    '"',
    "back\\slash",
    "1,5",
]


def test_drop_zone_round_trip_preserves_paths_timestamps_and_cells(spark, tmp_path):
    paths = [
        "a.csv",
        "/a.csv",
        "x//a.csv",
        "x/",
        "são paulo/b/c/d (cópia)+50%~*@=.csv",
        "_hidden/.too/_a.csv",
        "007/1/2",
    ]
    files = [
        make_file_rows(
            path, "2018-11-04 00:30:00.000123", CELLS, [], [None], ["\r", None]
        )
        for path in paths
    ]
    lines_df = make_file_lines_df(
        spark, *files, make_file_rows("a.csv", "2025-01-01 00:00:00", ["again"])
    )
    write_deliveries(lines_df, str(tmp_path))
    assert values(read_drop_zone(spark, str(tmp_path))) == values(lines_df)
    assert set(values(list_deliveries(spark, str(tmp_path)))) == set(
        values(lines_df, *FILE_COLUMNS)
    )


def test_drop_zone_without_deliveries_is_empty(spark, tmp_path):
    assert (
        list_deliveries(spark, str(tmp_path)).isEmpty()
        and read_drop_zone(spark, str(tmp_path)).isEmpty()
    )


def test_path_and_arrival_filters_prune_other_deliveries(spark, tmp_path):
    files = (
        make_file_rows(f"o/f/{name}", day, ["x"])
        for name in "ab"
        for day in ("2025-01-01", "2025-02-01")
    )
    write_deliveries(make_file_lines_df(spark, *files), str(tmp_path))
    filtered_df = read_drop_zone(
        spark, str(tmp_path), since=datetime(2025, 2, 1)
    ).where(F.col("file_path").endswith("a"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_corrupt_part_file_marks_delivery_unreadable(spark, tmp_path):
    write_deliveries(
        make_file_lines_df(
            spark, make_file_rows("o/f/iea_2025-01-31.csv", "2025-02-01", ["h"], ["1"])
        ),
        str(tmp_path),
    )
    (next(tmp_path.rglob("delivery=*")) / "part-cut.json").write_text(
        '{"line_no": 3, "cel'
    )
    assert values(inventory(read_drop_zone(spark, str(tmp_path))), "is_readable") == [
        False
    ]


def test_restore_compacts_small_deliveries_into_one_file_per_feed(spark):
    paths = [
        f"office {office}/{feed}_2025-01-31.csv"
        for office in range(20)
        for feed in ("iea", "Captação")
    ]
    days = ("2018-11-04 00:30:00.000123", "2025-02-01")
    lines_df = make_file_lines_df(
        spark,
        *(
            make_file_rows(path, day, CELLS, [], [None], [path, day])
            for path in paths
            for day in days
        ),
    )
    restored_df = restore_landing_zone(lines_df)
    assert values(restored_df) == values(lines_df)
    assert (
        len([path for path in restored_df.inputFiles() if "content=lines" in path]) == 2
    )


def test_corrupt_bundle_raises_instead_of_dropping_line(spark, tmp_path):
    lines_df = make_file_lines_df(
        spark, make_file_rows("o/f/iea_2025-01-31.csv", "2025-02-01", ["h"], ["1"])
    )
    write_deliveries(lines_df, str(tmp_path), bundled=True)
    (next(tmp_path.rglob("delivery=*")) / "part-cut.json").write_text(
        '{"line_no": 3, "cel'
    )
    with pytest.raises(Exception, match="A line is damaged"):
        inventory(read_drop_zone(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("delimiter, split_bytes", [(",", "128m"), (";", "701")])
def test_csv_export_round_trips_at_any_split_size(
    spark, tmp_path, delimiter, split_bytes
):
    rng = random.Random(4)
    written_rows = [rng.choices(CELLS, k=rng.choice([0, 2, 3, 5])) for _ in range(400)]
    path = tmp_path / "são paulo" / "a+b 100%.csv"
    path.parent.mkdir()
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(written_rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = values(
            read_exports(spark, str(tmp_path), delimiter),
            "line_no",
            "file_path",
            "cells",
        )
    relative_path = "são paulo/a+b 100%.csv"
    assert actual == [
        (line_no, relative_path, [cell or None for cell in row])
        for line_no, row in enumerate(written_rows, start=1)
    ]


def test_json_export_is_single_cell_and_truncated_csv_is_unreadable(spark, tmp_path):
    (tmp_path / "rates.json").write_text('[\n{"data": "01/07/2025"}]')
    (tmp_path / "cut.csv").write_text('a,b\n1,"unfinished\nmore')
    assert values(
        read_exports(spark, str(tmp_path)), "file_path", "line_no", "cells"
    ) == [
        ("cut.csv", None, None),
        ("rates.json", 1, ['[\n{"data": "01/07/2025"}]']),
    ]


@pytest.mark.parametrize("block_lines", [1, 3, 8, 1000])
def test_sheet_parsing_stops_at_five_consecutive_blank_rows_at_any_block_size(
    spark, block_lines
):
    rng = random.Random(5)
    lines, expected = [], []
    for sheet in range(60):
        line_numbers = sorted(rng.sample(range(2, 70), 45))
        rows = [
            rng.choice([["x"], ["y", None, "cut"], [], [None, "z"], [" "]])
            for _ in line_numbers
        ]
        lines += [
            (f"s{sheet}", "2025-01-01", line_no, row)
            for line_no, row in zip(line_numbers, rows)
        ]
        if sheet % 10:
            lines.append((f"s{sheet}", "2025-01-01", 1, ["", "h"]))
            row_mask = "".join(
                "#" if row[:1] in (["x"], ["y"]) else "." for row in rows
            ).split(".....")[0]
            expected += [
                (f"s{sheet}", line_numbers[i], [rows[i][0], ""])
                for i, flag in enumerate(row_mask)
                if flag == "#"
            ]
    actual_df = parse_fixed_width_rows(
        make_file_lines_df(spark, lines), block_lines=block_lines
    )
    assert values(actual_df, "file_path", "line_no", "cells") == sorted(expected)
