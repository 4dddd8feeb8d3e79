"""Tests that approximate aggregates stay within their stated error bounds, using DuckDB for the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from dealwake.operators import estimates
from dealwake.plans.analytics import approx_active_accounts, approx_deal_value_quantiles
from dealwake.plans.monitoring import approx_delivery_lag, approx_hot_keys
from dealwake.plans.shared_sql import MESSAGES, as_date
from tests.comparison import connect, collect_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_quantiles(approx_quantiles, sorted_values):
    for estimate, probability in zip(
        approx_quantiles, estimates.QUANTILES.values(), strict=True
    ):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(sorted_values) - 0.005
            <= probability
            <= upper_rank / len(sorted_values) + 0.005
        )


def test_active_accounts_within_error_bounds(spark, data_dir):
    query = f"""
        SELECT product, year({as_date("engage_date")}) AS engaged, count(*), count(DISTINCT account) FROM deals
        WHERE product IS NOT NULL AND account IS NOT NULL AND engage_date IS NOT NULL
        GROUP BY product, ROLLUP (engaged)"""
    exact = index_by_key(connect(data_dir).sql(query).fetchall(), 2)
    estimated = index_by_key(collect_rows(approx_active_accounts(spark, data_dir)), 2)
    assert estimated == {
        key: (deal_count, pytest.approx(account_count, rel=0.05, abs=2))
        for key, (deal_count, account_count) in exact.items()
    }


def test_deal_value_quantiles_within_error_bounds(spark, data_dir):
    query = """
        SELECT product, list(close_value ORDER BY close_value) FROM deals
        WHERE deal_stage = 'Won' AND close_value IS NOT NULL GROUP BY product"""
    exact = index_by_key(connect(data_dir).sql(query).fetchall(), 1)
    estimated = index_by_key(
        collect_rows(approx_deal_value_quantiles(spark, data_dir)), 1
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        assert estimated[key][0] == len(values)
        assert_quantiles(estimated[key][1:], values)


def test_delivery_lag_within_error_bounds(spark, data_dir):
    query = f"""
        WITH {MESSAGES}
        SELECT table_name, CAST(make_timestamp(epoch_us(msg_time)) AS DATE),
               list_sort(list(epoch_us(msg_time) // 1000 - ts_ms))
        FROM changes GROUP BY ALL"""
    exact = index_by_key(connect(data_dir).sql(query).fetchall(), 2)
    estimated = index_by_key(collect_rows(approx_delivery_lag(spark, data_dir)), 2)
    assert estimated.keys() == exact.keys()
    for key, (lags,) in exact.items():
        assert estimated[key][:2] == (len(lags), lags[-1])
        assert_quantiles(estimated[key][2:], lags)


def test_hot_keys_within_error_bounds(spark, data_dir):
    query = """
        SELECT topic, msg_key, count(*), sum(count(*)) OVER (PARTITION BY topic) FROM change_messages
        WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    exact = index_by_key(connect(data_dir).sql(query).fetchall(), 2)
    estimated = index_by_key(collect_rows(approx_hot_keys(spark, data_dir)), 2)
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    }
    for key, metrics in estimated.items():
        count, total = exact[key]
        assert count >= 0.001 * total
        assert metrics == (pytest.approx(count, abs=0.001 * total), total)


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1001 = 1 THEN 'warm' ELSE string(id) END AS msg_key"
    hot_keys = collect_rows(
        estimates.estimate_hot_keys(
            spark.range(1_000_000).selectExpr("'t' AS topic", key_expr)
        )
    )
    assert hot_keys == [("t", "hot", pytest.approx(2000, abs=1000), 1_000_000)]
