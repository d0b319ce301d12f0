"""Physical plans: no Python evaluation anywhere in the jobs, filters and column
selections reach the Parquet scans of the feed tables."""

from __future__ import annotations

import os

import pytest

from landfall.plans import approx, monitoring, transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("fn", [approx.approx_distinct_customers_daily,
                                approx.approx_amount_quantiles, approx.approx_top_products])
def test_no_python_in_sketch_plans(spark, data_dir, fn):
    assert not any(n in _plan(fn(spark, os.path.join(data_dir, "sf0.01"))) for n in PYTHON_NODES)


def test_area_filter_reaches_the_scan(spark, data_dir):
    plan = _formatted(spark, monitoring.landing_decoys(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(area,inbound)" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _formatted(spark, transactions.batch_landing_lag(spark,
                                                            os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<batch_dt:string,landed_at:timestamp_ntz>" in plan


def test_curated_reads_are_pruned(spark, data_dir):
    from landfall.plans import analytics
    plan = _formatted(spark, analytics.refunds_by_category(spark,
                                                           os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<amount:double,category:string>" in plan


def test_curation_shuffles_and_sorts_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    plan = _plan(transactions.curate(transactions.transaction_text_parse(spark, base)))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_conflicts_shuffle_once(spark, data_dir):
    plan = _plan(transactions.txnno_conflicts(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_products_are_limited_before_the_shuffle(spark, data_dir):
    from landfall.plans import analytics
    plan = _plan(analytics.top_products_per_category(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan
