"""Rerun laws of the table jobs on the regular tables."""

from __future__ import annotations

import os

import pytest
from landfall.plans import customers, jobs, loads
from landfall.sinks import tables
from landfall.sources import feeds


def test_merging_again_changes_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    merged = customers.merged_customer_table(feeds.cust_master(spark, base),
                                             feeds.cust_feed(spark, base))
    again = customers.merged_customer_table(merged, feeds.cust_feed(spark, base))
    def key(r):
        return tuple((x is None, x) for x in r)

    assert sorted(map(tuple, merged.collect()), key=key) == \
        sorted(map(tuple, again.select(*merged.columns).collect()), key=key)


def test_second_resume_loads_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    area = jobs.RunArea(spark, "resume-twice")
    log_table = area.table("load_log")
    feeds.load_log(spark, base).select(*loads.LOG_COLUMNS).write.saveAsTable(log_table)
    table, location = area.table("ext_transactions"), f"{area.root}/history"
    tables.ensure_history_table(spark, table, location)
    lines = feeds.txn_feed(spark, base).select("batch_dt", "line")
    first = loads.resume_loads(spark, lines, log_table, table, location)
    assert first.count() > 0
    assert loads.resume_loads(spark, lines, log_table, table, location).count() == 0
