"""Audit, repair and partition replacement of the transaction history, with made-up loads."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall import workspace
from landfall.plans import history, loads
from landfall.sinks import tables

LOG = "entry_id bigint, run_id bigint, job string, load_dt string, step string, status string, logged_at timestamp_ntz"


@pytest.fixture()
def log(spark):
    # Day of March, steps with their outcome. The 2nd is loaded twice, the load of the 3rd fails and
    # the insert runs all the same, the 4th never runs, and the 6th has no lines.
    steps = [(1, "create", "ok"), (1, "load", "ok"), (1, "insert", "ok"), (2, "load", "ok"), (2, "insert", "ok"),
             (2, "load", "ok"), (2, "insert", "ok"), (3, "load", "error"), (3, "insert", "ok"), (5, "load", "ok"),
             (5, "insert", "error"), (6, "load", "ok"), (6, "insert", "ok")]
    rows = [(i, i, "daily", f"2024-03-0{d}", step, status, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i // 2))
            for i, (d, step, status) in enumerate(steps)]
    return spark.createDataFrame(rows[::-1] + rows[2:3], LOG)


@pytest.fixture()
def feed(spark):
    rows = [(f"2024-03-0{d}", f"{d}{i},03-01-2024,7,1.5,Toys,Dice,Reno,Nevada,cash" if i else "")
            for d in (1, 2, 3, 4, 5) for i in range(d)]
    return spark.createDataFrame(rows, "batch_dt string, line string")


def test_audit(log, feed):
    found = {(r.load_dt[-1], r.batch_dt[-1]): (r.appends, r.rows_held, r.status)
             for r in history.audited_appends(log, feed).collect()}
    assert found == {("1", "1"): (1, 1, "ok"), ("2", "2"): (2, 4, "doubled"), ("3", "2"): (1, 2, "stale"),
                     ("3", "3"): (0, 0, "missing"), ("4", "4"): (0, 0, "missing"), ("5", "5"): (0, 0, "missing")}


def test_repair(spark, log, feed):
    root = workspace.run_folder(spark, "history-test")
    db = tables.ensure_database(spark, workspace.unique_name("history_"), f"{root}/db")
    table, location = f"{db}.ext_transactions", f"{root}/history"
    history.write_logged_history(spark, log, feed, table, location)
    stray = loads.history_rows_of(feed.where("batch_dt = '2024-03-05'")).selectExpr("* except (load_dt)", "'2024-04-01' load_dt")
    tables.external_partition_append(spark, stray, table, location)
    seen = spark.read.table(table).where("load_dt = '2024-03-02'")
    found = {r.load_dt[5:]: tuple(r)[1:] for r in history.repair_history(spark, feed, table, location).collect()}
    assert found == {"03-01": (1, 1, "kept"), "03-02": (4, 2, "replaced"), "03-03": (2, 3, "replaced"),
                     "03-04": (0, 4, "added"), "03-05": (0, 5, "added"), "04-01": (5, 0, "dropped")}
    assert seen.count() in (2, 4)  # a reader from before has the old rows or the new ones
    again = history.repair_history(spark, feed, table, location).collect()
    assert {(r.action, r.rows_before == r.rows_after) for r in again} == {("kept", True)} and len(again) == 5

    # A load after the repair joins the rows that the table shows, wherever they are now.
    more = loads.history_rows_of(feed.where("batch_dt in ('2024-03-01', '2024-03-02')"))
    tables.external_partition_append(spark, more, table, location, many_dates=True)
    count = {r.load_dt[-1]: r["count"] for r in spark.read.table(table).groupBy("load_dt").count().collect()}
    assert count == {"1": 2, "2": 4, "3": 3, "4": 4, "5": 5}


def test_old_rows_stay_readable_while_a_partition_is_replaced(spark, feed, monkeypatch):
    root = workspace.run_folder(spark, "history-test")
    db = tables.ensure_database(spark, workspace.unique_name("history_"), f"{root}/db")
    table, location = f"{db}.ext_transactions", f"{root}/history"
    rows = loads.history_rows_of(feed)
    tables.external_partition_append(spark, rows, table, location)
    dates, counts = tables.partition_dates, []

    def watch(*args):
        # Called when the new files are complete and not yet shown.
        counts.append(spark.read.table(table).count())
        return dates(*args)

    monkeypatch.setattr(tables, "partition_dates", watch)
    tables.external_partition_append(spark, rows.where("load_dt = '2024-03-05'").limit(2), table, location, replace=True)
    assert counts[0] == 15 and spark.read.table(table).count() == 12
