"""Copies, compaction and loads keep what they are given. The lines are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landfall import workspace
from landfall.functions import records
from landfall.plans import loads
from landfall.sinks import tables

LINES = ['1,d,2,3.5,games,ball,Rome,IT,cash', '2, Padded ,"O""Neil, J",30,x', "3,é,,,\\N"]


def _write(folder: str, lines: list[str]) -> str:
    os.makedirs(folder)
    with open(f"{folder}/part-0", "w", encoding="utf-8", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))
    return folder


def _lines(spark, path: str) -> list[str]:
    return sorted(r.value for r in spark.read.option("lineSep", "\n").text(path).collect())


@pytest.mark.parametrize("n", [1, 3])
def test_compaction_keeps_every_line_for_any_folder_name(spark, scratch, n):
    names = ["2024 03 05", "a+b", "100%", "2024-03-06"]
    for i, name in enumerate(names):
        _write(f"{scratch}/staging/{name}", [f"{name},{k}" for k in range(i * 5)])
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        loads.compact_batches(spark, f"{scratch}/staging", f"{scratch}/old", n)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for i, name in enumerate(names):
        found = []
        for part in workspace.data_files(spark, f"{scratch}/staging/{name}"):
            with open(f"{scratch}/staging/{name}/{part}", encoding="utf-8") as f:
                found += f.read().splitlines()
        assert sorted(found) == sorted(f"{name},{k}" for k in range(i * 5))


def test_an_empty_batch_leaves_staging_alone(spark, scratch):
    _write(f"{scratch}/empty", [])
    with pytest.raises(ValueError):
        tables.staging_load(spark, f"{scratch}/empty", "default.never_made", f"{scratch}/root")
    assert not spark.catalog.tableExists("default.never_made")


def test_plain_amounts(spark):
    values = {1e30: "1" + "0" * 30 + ".0", -1.25e-15: "-0.00000000000000125", 12345678.9: "12345678.9",
              1.5: "1.5", 1e7: "10000000.0", 123456789012345680.0: "123456789012345680.0"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r.v: r.t for r in df.select("v", records.plain_double_text("v").alias("t")).collect()} == values


def test_a_number_before_a_carriage_return_is_not_a_number(spark):
    df = spark.createDataFrame([("12\r",), ("12",)], "line string")
    rows = records.decode_transactions(df, "line", ["line"]).select("line", F.col("txnno")).collect()
    assert {r.line: r.txnno for r in rows} == {"12\r": None, "12": 12}
