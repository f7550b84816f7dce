"""Check that the key-range comparison matches a row-by-row comparison, using injected discrepancies."""

import random
from unittest import mock

import pytest

from tests.building import make_df, values
from tidebook.quality import staleness

MONTH_END_DATES = {
    202501: "2025-01-31",
    202502: "2025-02-28",
    202503: "2025-03-31",
    202504: "2025-04-30",
}
VALUE_COLUMNS = ("inflow", "redeemed", "net_flow", "name", "unit")
COLUMNS_DDL = "as_of date, inflow decimal(9,2), redeemed decimal(9,2), net_flow decimal(9,2), name string, unit string"


def run_month_comparison(
    spark, stored: dict, fresh: dict, entity: str = "client_id"
) -> list[tuple]:
    row_sets = (
        [
            (entity_id, MONTH_END_DATES[month], *row)
            for (entity_id, month), row in side.items()
        ]
        for side in (stored, fresh)
    )
    dfs = (make_df(spark, f"{entity} bigint, {COLUMNS_DDL}", rows) for rows in row_sets)
    return values(staleness.compare_months(*dfs, (entity, "as_of"), VALUE_COLUMNS))


@pytest.mark.parametrize("entity", ["client_id", "adviser_code"])
def test_random_discrepancy_counts_match_row_by_row_comparison(
    spark, no_broadcast, entity
):
    rng = random.Random(3)
    entity_ids = [-(2**63), 2**63 - 1, *range(-70, 400), *range(1_000, 90_000, 997)]
    fresh = {
        (entity_id, month): (5, -2, 3, "a", None)
        for entity_id in entity_ids
        for month in list(MONTH_END_DATES)[1:]
    }
    stored = {key: row for key, row in fresh.items() if key[1] != 202504} | {
        (7, 202501): (1, 0, 1, None, None)
    }
    for entity_id in rng.sample(entity_ids, 60):
        if (fault_type := rng.randrange(4)) < 2:
            del (stored, fresh)[fault_type][entity_id, 202503]
        else:
            stored[entity_id, 202503] = (
                (5, -2, 3, None, "a") if fault_type == 2 else (6, -3, 3, "a", None)
            )
    expected = []
    for month in MONTH_END_DATES:
        old, new = (
            {key: row for key, row in side.items() if key[1] == month}
            for side in (stored, fresh)
        )
        row_counts, common_keys = (len(old), len(new)), old.keys() & new.keys()
        changed_counts = [
            sum(old[key][:width] != new[key][:width] for key in common_keys)
            for width in (len(VALUE_COLUMNS), 2)
        ]
        net_flows = [sum(row[2] for row in side.values()) for side in (old, new)]
        client_counts = row_counts if entity == "client_id" else (None, None)
        unmatched_counts = len(new) - len(common_keys), len(old) - len(common_keys)
        expected.append(
            (
                month,
                *row_counts,
                *client_counts,
                *net_flows,
                *unmatched_counts,
                *changed_counts,
                old != new,
            )
        )
    assert run_month_comparison(spark, stored, fresh, entity) == expected


def test_joins_only_mismatched_key_range(spark):
    fresh = {
        (client_id, month): (client_id, 0, client_id)
        for client_id in range(640)
        for month in MONTH_END_DATES
    }
    stored = {key: row for key, row in fresh.items() if key[1] != 202504}
    stored[70, 202502], stored[71, 202502] = stored[71, 202502], stored[70, 202502]
    with mock.patch.object(
        staleness, "count_differences", wraps=staleness.count_differences
    ) as join_spy:
        monthly_results = run_month_comparison(spark, stored, fresh)
    assert [row[7:10] for row in monthly_results] == [
        (0, 0, 0),
        (0, 0, 2),
        (0, 0, 0),
        (640, 0, 0),
    ]
    for df in join_spy.call_args.args[:2]:
        assert values(df, "client_id", "as_of") == [
            (client_id, MONTH_END_DATES[202502]) for client_id in range(64, 128)
        ]
