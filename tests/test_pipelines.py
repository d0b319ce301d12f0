"""Side effects of the file and table jobs on small landed files built here: part
counts, folder names, fail-if-exists, skip when missing, append against replace."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from landfall import workspace
from landfall.plans import loads
from landfall.sinks import tables
from landfall.sources import files as file_sources
from test_records import CUSTOMER_LINES, TXN_LINES

RUN_TS = dt.datetime(2024, 3, 5, 14, 7, 9, 876000)


def _write(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def _parts(path: str, ext: str) -> list[str]:
    return [n for n in os.listdir(path) if n.startswith("part-") and n.endswith(ext)]


@pytest.fixture()
def db(spark, scratch):
    name = workspace.unique_name("t_")
    tables.ensure_database(spark, name, f"{scratch}/warehouse")
    return name


def test_batch_compaction_keeps_lines(spark, scratch):
    staging = f"{scratch}/staging/txns"
    for d in ("2024-03-05", "2024-03-06"):
        _write(f"{staging}/{d}/part-0", TXN_LINES[:4])
        _write(f"{staging}/{d}/part-1", TXN_LINES[4:])
    before = sorted(tuple(r) for r in loads.read_batches(spark, staging).collect())
    loads.compact_batches(spark, staging, f"{scratch}/kept", n=1)
    after = sorted(tuple(r) for r in loads.read_batches(spark, staging).collect())
    assert before == after
    assert all(len([n for n in os.listdir(f"{staging}/{d}") if not n.startswith(".")]) == 1
               for d in ("2024-03-05", "2024-03-06"))
    loads.compact_batches(spark, staging, f"{scratch}/kept2", n=3)
    assert all(len([n for n in os.listdir(f"{staging}/{d}") if not n.startswith(".")]) == 3
               for d in ("2024-03-05", "2024-03-06"))
    assert sorted(tuple(r) for r in loads.read_batches(spark, staging).collect()) == before


def test_merge_publishes_in_one_step(spark, scratch, db):
    df = spark.createDataFrame([(1, "a", "b", "c", 3)], "id int, custfname string, "
                               "custlname string, custprofession string, custage smallint")
    name = f"{db}.customers"
    tables.publish_partitioned_version(spark, df, name, "custage", db)
    first = spark.read.table(name).collect()
    tables.publish_partitioned_version(spark, df.union(df), name, "custage", db)
    assert len(first) == 1 and spark.read.table(name).count() == 2


def test_csv_scan_raw_and_typed_from_files(spark, scratch):
    src = _write(f"{scratch}/in/custs", CUSTOMER_LINES)
    assert file_sources.csv_scan_raw(spark, src).count() == len(CUSTOMER_LINES) - 2
    assert file_sources.csv_scan_typed(spark, src).count() == 8


def test_merge_replaces_an_existing_table(spark, db):
    df = spark.createDataFrame([(1, "a", "b", "c", 3)], "id int, custfname string, "
                               "custlname string, custprofession string, custage smallint")
    name = f"{db}.existing_customers"
    tables.table_overwrite(df, name)
    for copies in (df.union(df), df.union(df).union(df)):
        tables.publish_partitioned_version(spark, copies, name, "custage", db)
        assert spark.read.table(name).count() == copies.count()


def test_untyped_read_finds_its_own_width(spark, scratch):
    nine = _write(f"{scratch}/in/txns/part-1", ["", "a,b,c,d,e,f,g,h,i", "a,b", ",".join("abcdefghijk")])
    _write(f"{scratch}/in/txns/part-2", ["x"])
    for path in (nine, f"{scratch}/in/txns"):
        assert file_sources.csv_scan_raw(spark, path).columns == [f"_c{i}" for i in range(9)]
    rows = file_sources.csv_scan_raw(spark, nine).collect()
    assert [r["_c8"] for r in rows] == ["i", None, "i"]
    empty = file_sources.csv_scan_raw(spark, _write(f"{scratch}/in/empty", []))
    assert (empty.columns, empty.count()) == (["_c0"], 0)


def test_dated_scan_takes_a_schema_and_a_separator(spark, scratch):
    _write(f"{scratch}/in/sold_030524", ["1;2.5", "x;1", "2;"])
    day, schema = dt.date(2024, 3, 5), T.StructType().add("n", T.IntegerType()).add("amount", T.DoubleType())
    found = file_sources.dated_scan_if_exists(spark, f"{scratch}/in", day, "sold_", schema, ";")
    assert sorted(map(tuple, found.collect())) == [(1, 2.5), (2, None)]
    assert len(file_sources.dated_scan_if_exists(spark, f"{scratch}/in", day, "sold_", sep=";").columns) == 2
    assert file_sources.dated_scan_if_exists(spark, f"{scratch}/in", day, schema=schema) is None
