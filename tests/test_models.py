"""Tests that the models beat simple baselines on held-out deals and have no target leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from dealwake.functions.dates import to_epoch_day
from dealwake.plans.predictions import (
    FIRST_FORECAST_MONTH,
    TRAINING_CUTOFF,
    account_segments,
    deal_value_model,
    deal_win_model,
    revenue_forecast,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import InputTables, replica_row

CUTOFF = to_epoch_day(TRAINING_CUTOFF)
FORECAST_START = to_epoch_day(FIRST_FORECAST_MONTH)


def table(data_dir, name):
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


@pytest.fixture
def deals(large_sample_dir):
    df = table(large_sample_dir, "deals")
    return df.assign(value=df.close_value.astype(float), won=df.deal_stage == "Won")


def read_quality_report(root):
    (report_path,) = root.rglob("quality.json")
    return json.loads(report_path.read_text())


def area_under_roc(is_won, scores):
    wins, losses = is_won.sum(), (~is_won).sum()
    return (scores.rank()[is_won].sum() - wins * (wins + 1) / 2) / (wins * losses)


def test_win_model_auc_beats_product_win_rate_baseline(
    spark, large_sample_dir, deals, tmp_path
):
    closed_deals = deals[deals.deal_stage.isin(["Won", "Lost"])]
    training = closed_deals[closed_deals.close_date < CUTOFF]
    scores = deal_win_model(spark, large_sample_dir, str(tmp_path)).toPandas()
    assert sorted(scores.id) == sorted(set(deals.id) - set(training.id))
    assert scores.win_probability.between(0, 1).all()

    held_out = closed_deals.merge(scores)
    baseline = (
        held_out["product"]
        .map(training.groupby("product").won.mean())
        .fillna(training.won.mean())
    )
    auc = area_under_roc(held_out.won, held_out.win_probability)
    assert auc > area_under_roc(held_out.won, baseline)
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_value_model_mae_beats_product_median_baseline(
    spark, large_sample_dir, deals, tmp_path
):
    won_deals = deals[deals.won & (deals.value > 0)]
    training = won_deals[won_deals.close_date < CUTOFF]
    predictions = deal_value_model(spark, large_sample_dir, str(tmp_path)).toPandas()
    assert sorted(predictions.id) == sorted(deals.id[~(deals.close_date < CUTOFF)])

    held_out = won_deals.merge(predictions)
    baseline = (
        held_out["product"]
        .map(training.groupby("product").value.median())
        .fillna(training.value.median())
    )
    mae = (held_out.predicted_value - held_out.value).abs().mean()
    assert mae < (baseline - held_out.value).abs().mean()
    assert read_quality_report(tmp_path)["mean_absolute_error"] == pytest.approx(mae)


def test_forecast_beats_trailing_year_mean_baseline(spark, large_sample_dir, deals):
    products = (
        table(large_sample_dir, "products")
        .sort_values("id")
        .drop_duplicates("product", keep="last")
    )
    closed_deals = deals.dropna(subset="close_date").merge(
        products[["product", "series"]].dropna()
    )
    month = (
        pd.to_datetime(closed_deals.close_date, unit="D")
        .dt.to_period("M")
        .dt.start_time.dt.date
    )
    monthly_revenue = closed_deals.groupby(["series", month]).value.sum()
    last_year = closed_deals[
        closed_deals.close_date.between(FORECAST_START - 365, FORECAST_START - 1)
    ]

    forecast = (
        revenue_forecast(spark, large_sample_dir)
        .toPandas()
        .set_index(["series", "month_start"])
    )
    actual = monthly_revenue.reindex(forecast.index, fill_value=0).to_numpy()
    baseline = (
        last_year.groupby("series")
        .value.sum()
        .reindex(forecast.index, level="series", fill_value=0)
        / 12
    )
    assert (
        len(forecast)
        == 3 * closed_deals[closed_deals.close_date < FORECAST_START].series.nunique()
    )
    assert forecast.actual_revenue.astype(float).to_numpy() == pytest.approx(actual)
    assert (
        np.abs(forecast.forecast_revenue - actual).sum()
        < np.abs(baseline - actual).sum()
    )


def test_segments_have_lower_inertia_than_revenue_quintiles(
    spark, sample_dir, tmp_path
):
    accounts = (
        table(sample_dir, "accounts")
        .astype({"revenue": float})
        .sort_values(["revenue", "id"])
    )
    accounts = accounts[
        accounts.year_established.notna()
        & (accounts.revenue >= 0)
        & (accounts.employees >= 0)
    ]
    features = np.column_stack(
        [
            accounts.year_established,
            np.log1p(accounts.revenue),
            np.log1p(accounts.employees),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        return np.stack(
            [
                ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )

    segment_by_id = dict(account_segments(spark, sample_dir, str(tmp_path)).collect())
    segments = accounts.id.map(segment_by_id).to_numpy()
    quintiles = np.arange(len(features)) * 5 // len(features)
    assert segment_by_id.keys() == set(accounts.id)
    assert (squared_distances(segments).argmin(axis=0) == segments).mean() >= 0.95
    assert (
        segments.choose(squared_distances(segments)).sum()
        < quintiles.choose(squared_distances(quintiles)).sum()
    )

    (output_path,) = tmp_path.glob("derived/account_segments/*")
    assert list(pd.read_parquet(output_path).sort_values("segment")["size"]) == list(
        np.bincount(segments)
    )


@pytest.mark.parametrize("model", [deal_win_model, deal_value_model, revenue_forecast])
def test_outcomes_after_cutoff_do_not_leak_into_predictions(spark, tmp_path, model):
    def predict(scenario, outcome):
        tables = generate_edge_case_tables(seed=3)
        inputs = InputTables(spark, tmp_path / scenario)
        for parent in ("accounts", "products", "sales_teams"):
            inputs.add(parent, tables[parent])
        historical_deals = [
            deal for deal in tables["deals"] if deal["close_date"] in range(-1, CUTOFF)
        ]
        inputs.add(
            "deals",
            (
                deal if deal in historical_deals else deal | outcome
                for deal in tables["deals"]
            ),
        )
        return [row[-1] for row in sorted(model(spark, inputs.path).collect())]

    original = predict("original", {})
    altered_outcome = {
        "deal_stage": "Won",
        "close_date": FORECAST_START,
        "close_value": "123456",
        "stream_ts": 5,
    }
    assert original and all(0 <= prediction < float("inf") for prediction in original)
    assert predict("altered", altered_outcome) == pytest.approx(original)


def test_predicted_values_do_not_depend_on_partitioning(spark, sample_dir, configure):
    expected = dict(deal_value_model(spark, sample_dir).collect())
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert dict(deal_value_model(spark, sample_dir).collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("model", "neutral"), [(deal_win_model, 0.5), (deal_value_model, 0.0)]
)
def test_model_returns_neutral_prediction_without_training_data(
    spark, inputs, model, neutral
):
    inputs.add("deals", [replica_row(1)])
    assert [tuple(row) for row in model(spark, inputs.path).collect()] == [
        (1, pytest.approx(neutral))
    ]


def test_identical_accounts_share_a_segment(spark, inputs):
    inputs.add(
        "accounts",
        [
            replica_row(n, year_established=2000, revenue="1", employees=3)
            for n in range(4)
        ],
    )
    assert {row.segment for row in account_segments(spark, inputs.path).collect()} == {
        0
    }
