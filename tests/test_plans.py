"""Test query plan properties that matter at scale: pruning, predicate pushdown and shuffle counts."""

import re
from datetime import date

import pytest

from tests.building import NO_BROADCAST, get_physical_plan, session_settings
from tidebook.gold.net_flow import CLIENT_MONTHS, FLOW_HISTORIES
from tidebook.gold.net_flow_merge import MergeRun, build_window_catalog
from tidebook.ingest import feeds
from tidebook.plans.catalog import Catalog
from tidebook.plans.inputs import open_catalog
from tidebook.reports.holdings import issuer_concentration
from tidebook.reports.satisfaction import nps_by_reason
from tidebook.scorecard.formula_text import Formula
from tidebook.scorecard.formulas import SOURCE_DATES, SOURCES, build_formula_aggregation
from tidebook.silver.flows import REDEMPTIONS, gross_inflows, redemptions
from tidebook.silver.returns import RETURNS
from tidebook.silver.wealth import PROFILE_HISTORY, WEALTH_FACT
from tidebook.sources.landed import CLIENT_SNAPSHOTS, DROP_FILES


@pytest.fixture
def catalog(spark, tiny_data):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield Catalog(spark, tiny_data)


def test_scans_prune_unused_columns(spark, catalog):
    assert (
        "struct<client_id:bigint,snap_date:date,adviser_code:string,net_wealth:"
        in get_physical_plan(catalog[WEALTH_FACT])
    )
    assert "remark" not in get_physical_plan(nps_by_reason(spark, catalog.data_dir))


def test_filters_are_pushed_down_to_scan(spark, catalog):
    assert "EqualTo(direction,-1)" in get_physical_plan(catalog[REDEMPTIONS])
    assert "EqualTo(custody,house)" in get_physical_plan(
        issuer_concentration(spark, catalog.data_dir)
    )


def test_windows_and_joins_on_client_key_share_one_shuffle(catalog):
    assert get_physical_plan(catalog[RETURNS]).count("Exchange") == 2
    # Two exchanges for the snapshots, and one each for the client register and the holdings.
    assert get_physical_plan(catalog[PROFILE_HISTORY]).count("Exchange") == 4


def test_feed_path_filter_is_pushed_down_to_archive_scan(catalog):
    assert "StringContains(file_path,cdi_)" in get_physical_plan(
        feeds.RATES.archived_lines(catalog[DROP_FILES])
    )


def test_single_month_formulas_share_one_date_filtered_scan(catalog):
    formula_texts = {
        "SUM": "net_wealth FROM client_snapshots",
        "CUSTOM": "MAX(funds) FROM client_snapshots WHERE is_active",
    }
    formulas = {
        aggregation: Formula.read(text, aggregation, SOURCE_DATES)
        for aggregation, text in formula_texts.items()
    }
    february_df = catalog.within_months(SOURCES, 202402, 202402)[CLIENT_SNAPSHOTS]
    plan = get_physical_plan(
        build_formula_aggregation(february_df, "snap_date", formulas)
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"DataFilters: \[[^]]*>= 2024-02-01", plan)
    assert "LessThanOrEqual(snap_date,2024-02-29)" in get_physical_plan(february_df)


def test_windowed_merge_prunes_partitions_for_totals_and_columns_for_history(
    spark, tiny_data, store
):
    for job in (gross_inflows, redemptions):
        job(spark, tiny_data, store.root)
    run = MergeRun(date(2025, 4, 1), start=date(2025, 2, 10))
    catalog = build_window_catalog(open_catalog(spark, tiny_data, store.root), run)
    assert set(
        re.findall(r"part=(\d+)", " ".join(catalog[CLIENT_MONTHS].inputFiles()))
    ) == {"202502", "202503"}
    assert set(
        re.findall("ReadSchema: (.*)", get_physical_plan(catalog[FLOW_HISTORIES]))
    ) == {"struct<client_id:bigint,flow_date:date>"}
