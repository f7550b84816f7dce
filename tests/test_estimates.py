"""Tests comparing approximate aggregates with exact results, and model predictions with actual outcomes."""

import random
from collections import defaultdict
from datetime import date

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import make_df, values
from tests.comparison import connect_duckdb
from tidebook.models.alerts import redemption_alerts
from tidebook.models.anomalies import score_anomalies
from tidebook.models.flow_forecast import ERROR_TABLE, net_flow_forecast
from tidebook.models.redemption_risk import (
    QUALITY_TABLE,
    redemption_risk_model,
    with_outcome,
)
from tidebook.plans.statements import build_statement
from tidebook.reports.client_base import approx_active_clients
from tidebook.reports.returns import approx_return_quartiles
from tidebook.sources.landed import FLOW_LEDGER
from tidebook.sources.store import Store

APRIL = date(2025, 4, 1)


def test_active_client_estimates_are_within_five_percent(spark, medium_data):
    with connect_duckdb(medium_data) as connection:
        active_clients = connection.sql(
            "SELECT segment, strftime(snap_date, '%Y%m')::INT, list(client_id) FROM client_snapshots "
            "WHERE is_active GROUP BY ALL"
        ).fetchall()
    estimates = approx_active_clients(spark, medium_data).collect()
    assert sorted(str(tuple(row[:2])) for row in estimates) == sorted(
        str(row[:2]) for row in active_clients
    )
    for segment, month, *approx_counts in estimates:
        for approx_count, start_month in zip(
            approx_counts, (month, month // 100 * 100, month - 99)
        ):
            exact_count = len(
                {
                    client_id
                    for s, m, client_ids in active_clients
                    if s == segment and start_month <= m <= month
                    for client_id in client_ids
                }
            )
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_quartile_estimates_are_observed_values_within_one_percent_rank_error(
    spark, medium_data
):
    returns_by_month = defaultdict(list)
    with connect_duckdb(medium_data) as connection:
        for _, month, return_pct, *_ in connection.sql(
            build_statement("client_return_ranking")
        ).fetchall():
            returns_by_month[month].append(return_pct)
    estimates = approx_return_quartiles(spark, medium_data).collect()
    assert {row.yyyymm: row.clients for row in estimates} == {
        month: len(returns) for month, returns in returns_by_month.items()
    }
    for month, client_count, *quartiles in estimates:
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in returns_by_month[month]
            assert (
                sum(value < quartile for value in returns_by_month[month])
                <= (probability + 0.01) * client_count + 1
            )
            assert (
                sum(value <= quartile for value in returns_by_month[month])
                >= (probability - 0.01) * client_count - 1
            )


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_redemption_risk_meets_holdout_auc_without_data_leakage(
    spark, small_data, store, tmp_path
):
    scored_df = redemption_risk_model(spark, small_data, store.root)
    scored_pdf = scored_df.toPandas()
    auc = area_under_roc(scored_pdf.risk, scored_pdf.withdrew)
    assert auc >= 0.7
    assert scored_pdf.risk.between(0, 1).all()
    assert values(Store(spark, store.root).read(QUALITY_TABLE)) == [
        pytest.approx(auc, abs=0.005)
    ]

    for table_name, date_column in (
        ("flow_ledger", "flow_date"),
        ("client_snapshots", "snap_date"),
    ):
        pre_holdout_table = pq.read_table(f"{small_data}/{table_name}.parquet").filter(
            pc.field(date_column) < APRIL
        )
        pq.write_table(
            pre_holdout_table.sort_by([(date_column, "descending")]),
            tmp_path / f"{table_name}.parquet",
        )
    scored_without_holdout_df = redemption_risk_model(spark, str(tmp_path))
    assert values(scored_without_holdout_df, "client_id", "risk") == values(
        scored_df, "client_id", "risk"
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, medium_data, store):
    forecast_pdf = (
        net_flow_forecast(spark, medium_data, store.root)
        .toPandas()
        .astype({"actual": float})
    )
    with connect_duckdb(medium_data) as connection:
        in_march = "BETWEEN '2025-03-01' AND '2025-03-31'"
        client_count = len(
            connection.sql(
                f"SELECT DISTINCT client_id FROM client_snapshots WHERE snap_date {in_march}"
            ).fetchall()
        )
        march_flows = connection.sql(
            "SELECT client_id, sum(amount)::DOUBLE FROM flow_ledger "
            f"WHERE direction <> 0 AND flow_date {in_march} GROUP BY 1"
        ).fetchall()
    naive_error = (
        (forecast_pdf.client_id.map(dict(march_flows)).fillna(0) - forecast_pdf.actual)
        .abs()
        .sum()
    )
    nonzero_pdf = forecast_pdf[forecast_pdf.actual != 0]
    assert forecast_pdf.yyyymm.value_counts().to_dict() == dict.fromkeys(
        (202504, 202505, 202506), client_count
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < 0.8 * naive_error
    assert (nonzero_pdf.forecast * nonzero_pdf.actual > 0).mean() >= 0.65
    assert sum(
        values(Store(spark, store.root).read(ERROR_TABLE), "naive_absolute_error")
    ) == pytest.approx(naive_error)


def test_march_alerts_meet_precision_threshold(spark, medium_data):
    alerts_df = redemption_alerts(spark, medium_data, as_of=date(2025, 3, 31))
    outcomes = values(
        with_outcome(alerts_df, FLOW_LEDGER.read(spark, medium_data), APRIL), "withdrew"
    )
    assert len(outcomes) > 300
    assert sum(outcomes) / len(outcomes) > 0.55
    ranked_pdf = alerts_df.orderBy("place").toPandas()
    assert ranked_pdf.client_id.is_unique
    assert ranked_pdf.amount_at_risk.is_monotonic_decreasing
    assert ranked_pdf.expected_on.between(APRIL, date(2025, 6, 30)).all()


def test_flags_injected_anomalies_but_not_population_wide_drop(spark):
    rng = random.Random(6)
    rows = {
        (f"P{person}", month): 1000
        + 50 * person
        + rng.uniform(-20, 20)
        - (150 if month == 202406 else 0)
        for person in range(200)
        for month in range(202401, 202413)
    }
    rows["P3", 202409] -= 400
    rows["P8", 202402] += 400
    rows |= {
        ("steady", 202401): 5,
        ("steady", 202402): 5,
        ("new", 202412): 7,
        ("new", 202411): None,
    }
    scorecard_df = make_df(
        spark,
        "crm_id string, yyyymm int, realized double, indicator_code string, achievement int",
        [
            (*key, realized, "A", 900 if key[0] == "P8" else 100)
            for key, realized in rows.items()
        ],
    )
    anomalies_df = score_anomalies(scorecard_df).where("is_anomaly")
    assert values(anomalies_df, "crm_id", "yyyymm", "missed_by_limits") == [
        ("P3", 202409, True),
        ("P8", 202402, False),
    ]
