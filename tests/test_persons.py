"""Merging and erasing customers, over made-up people."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall import workspace
from landfall.plans import persons
from landfall.sinks import tables

CURRENT = ("id int, delivered_at timestamp_ntz, line_id bigint, custfname string, custlname string, "
           "custage smallint, custprofession string")


def test_each_person_has_one_record_with_the_newest_values(spark):
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    current = spark.createDataFrame([
        (5, None, None, "ann", "Poe", 40, "Pilot"),
        (9, early, 4, "Ann", "Poe", 41, "Nurse"),
        (12, late, 3, "ANN", "Poe", 41, None),
        (20, None, None, "Bob", "Ray", 30, "Actor"),
        (21, None, None, "bob", "Ray", 30, "Baker"),
        (30, None, None, None, None, None, None),
    ], CURRENT)
    clusters = spark.createDataFrame([(5, 5, 3), (9, 5, 3), (12, 5, 3), (20, 20, 2), (21, 20, 2)],
                                     "id int, cluster_id int, size bigint")
    merged = persons.merged_registrations(current, clusters)
    assert {r.id: tuple(r)[1:] for r in merged.collect()} == {
        5: ([9, 12], "ANN", "Poe", 41, "Nurse"),
        20: ([21], "Bob", "Ray", 30, "Actor"),
        30: ([], None, None, None, None)}

    sales = spark.createDataFrame([(1, 12), (2, 5), (3, 21), (4, 99), (5, None)] + [(i, 9) for i in range(6, 300)],
                                  "txnno int, custno int")
    moved = persons.sales_of_persons(sales, merged)
    assert {r.custno: r["count"] for r in moved.groupBy("custno").count().collect()} == {5: 296, 20: 1, 99: 1, None: 1}


@pytest.mark.parametrize(("line", "held"), [
    ("12,Ann,Poe,40,Pilot", True), (" +0012 ,x", True), ("12", True), ("120,Ann", False), ("x12,Ann", False),
    ("-12,Ann", False), ("", False), ('"12",Ann', False), ("1 2,Ann", False), ("-0,Ann", True), ("000", True),
    ("12\r", False), ("7,12", False)])
def test_lines_of_a_customer(spark, line, held):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(persons.delivered_for("line", [0, 12])).first()[0] is held


def test_erasing_changes_only_partitions_that_hold_the_customer(spark):
    db = tables.ensure_database(spark, workspace.unique_name("erase_"), workspace.run_folder(spark, "erase-test"))
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "b"), (1, "it's"), (1, None), (4, None)],
                                 "id int, part string")
    table = tables.table_overwrite_partitioned(rows, f"{db}.people", "part")

    def files(part: str) -> set[str]:
        found = spark.read.table(table).where(F.col("part") == part).select("_metadata.file_path").distinct()
        return {r[0] for r in found.collect()}

    before = files("b")
    found = persons.erase(spark, table, "part", F.col("id") == 1)
    assert {tuple(r) for r in found.collect()} == {("a", 3, 2), ("it's", 1, 1), (persons.NULL_PARTITION, 2, 1)}
    left = [(2, "a"), (3, "b"), (None, "b"), (4, None)]
    assert sorted(map(tuple, spark.read.table(table).collect()), key=str) == sorted(left, key=str)
    assert files("b") == before
    assert persons.erase(spark, table, "part", F.col("id") == 1).isEmpty()

    assert persons.erase(spark, table, "part", F.col("id") == 3, blank="id").first()[1:] == (2, 1)
    assert spark.read.table(table).where("part = 'b' and id is null").count() == 2

    # The last row of the partition without a value.
    assert persons.erase(spark, table, "part", F.col("id") == 4).count() == 1
    assert spark.read.table(table).count() == 3
