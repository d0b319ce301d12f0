"""The customer history under repeated, later and late deliveries, with made-up customers."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall import workspace
from landfall.plans import customers
from landfall.sinks import tables

SCHEMA = ("id int, delivered_at timestamp_ntz, line_id bigint, custfname string, custlname string, "
          "custage smallint, custprofession string")


def _day(n):
    return dt.datetime(2024, 3, n) if n else None


def _versions(spark, *rows):
    """Rows of id, day of March (None: the customer table), line and age."""
    full = [{"id": i, "delivered_at": _day(d), "line_id": n, "custfname": "Ann", "custlname": None,
             "custage": age, "custprofession": "Pilot"} for i, d, n, age in rows]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in full], SCHEMA)


def _rows(spark, name):
    return sorted((r["id"], r["version"], r["custage"], r["valid_from"] and r["valid_from"].day,
                   r["valid_to"] and r["valid_to"].day, r["is_current"])
                  for r in spark.read.table(name).collect())


@pytest.fixture()
def history(spark):
    db = tables.ensure_database(spark, workspace.unique_name("history_"),
                                workspace.run_folder(spark, "history-test"))
    name = f"`{db}`.customer_history"
    customers.apply_deliveries(spark, _versions(
        spark, (1, None, None, 30), (1, 5, 1, 31), (2, 5, 2, 40)), name)
    return name


FIRST = [(1, 1, 30, None, 5, False), (1, 2, 31, 5, None, True), (2, 1, 40, 5, None, True)]


def test_later_deliveries_close_the_open_row_once(spark, history):
    assert _rows(spark, history) == FIRST
    later = _versions(spark, (1, 8, 3, 32), (1, 8, 4, 33), (2, 8, 5, 40), (3, 8, 6, 50))
    want = sorted([FIRST[0], (1, 2, 31, 5, 8, False), (1, 3, 32, 8, 8, False),
                   (1, 4, 33, 8, None, True), FIRST[2], (3, 1, 50, 8, None, True)])
    closed = spark.sql(f"SHOW TBLPROPERTIES {history} ('history.closed')").first()["value"]
    for _ in range(2):
        customers.apply_deliveries(spark, later, history)
        assert _rows(spark, history) == want
    # The closed rows of the first load are still the files written then.
    assert spark.sql(f"SHOW TBLPROPERTIES {history} ('history.closed')").first()["value"] == closed
    assert spark.read.parquet(f"{closed}/applied=0").count() == 1
    assert spark.read.parquet(f"{closed}/applied=2").count() == 0


def test_a_late_delivery_takes_its_place_without_overlap(spark, history):
    late = _versions(spark, (1, 3, 9, 35))
    want = [(1, 1, 30, None, 3, False), (1, 2, 35, 3, 5, False), (1, 3, 31, 5, None, True), FIRST[2]]
    for _ in range(2):
        customers.apply_deliveries(spark, late, history)
        assert _rows(spark, history) == want


def test_a_new_history_follows_the_order_of_delivery(spark, scratch):
    # Made-up customers. The full extract comes after a daily file here.
    def line(n, name, day, text):
        return n, name, 1, _day(day), text

    feed = spark.createDataFrame(
        [line(1, "custs_030324", 3, "1,Ann,Low,31,Pilot"), line(2, "custs", 5, "1,Ann,Low,32,Pilot"),
         line(3, "custs_030624", 6, "1,Ann,Low,32,Pilot")],
        "line_id bigint, file_name string, line_no int, delivered_at timestamp_ntz, line string")
    feed.write.parquet(f"{scratch}/cust_feed.parquet")
    spark.createDataFrame([(1, "Ann", "Low", "Pilot", 30)], "id bigint, custfname string, custlname string, "
                          "custprofession string, custage smallint").write.parquet(f"{scratch}/cust_master.parquet")
    rows = customers.customer_scd2_history(spark, scratch).orderBy("version").collect()
    assert [(r.version, r.custage, r.valid_from and r.valid_from.day, r.is_current) for r in rows] == [
        (1, 30, None, False), (2, 31, 3, False), (3, 32, 5, True)]
