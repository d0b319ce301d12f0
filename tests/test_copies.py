"""Untyped copies, with made-up records that hold quotes, separators and odd ends."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from landfall import workspace
from landfall.functions import delimited
from landfall.plans import copies


def split(line: str) -> list[str | None]:
    """The fields of a landed line, one character after the other."""
    line, found, at = line.removesuffix("\r"), [], 0
    while True:
        end = at
        if line[at:at + 1] == '"':
            end = line.find('"', at + 1)
            while end >= 0 and line[end + 1:end + 2] not in ("", ","):
                end = line.find('"', end + 1)
            if end > 0:
                found.append(line[at + 1:end] or None)
                if end + 1 == len(line):
                    return found
                at = end + 2
                continue
        end = line.find(",", at)
        found.append((line[at:] if end < 0 else line[at:end]) or None)
        if end < 0:
            return found
        at = end + 1


def test_fields_survive_any_separator(spark):
    rng = random.Random(1)
    lines = [(i, "".join(rng.choices('",|a \\\r', k=rng.randint(1, 14)))) for i in range(5000)]
    rows = spark.createDataFrame(lines, "n int, line string").withColumn("fields", delimited.landed_fields("line"))
    for i, sep in enumerate("|,;\\"):
        rows = rows.withColumn(f"copy{i}", delimited.copied_fields(delimited.joined_fields("fields", sep), sep))
    for row in rows.collect():
        assert row[2:] == (split(row.line),) * 5
    for sep in ("", "||", '"', "\n"):
        with pytest.raises(ValueError):
            delimited.landed_fields("line", sep)


def test_transfer_there_and_back(spark):
    lines = ["a,b,c", "a,b,c", '"x,y",z|\\N, "q" ', 'a"|b,"', "", "\r", ",", '""', " ,\t,é", "a,b,c,d,e,f\r\r"]
    feed = spark.createDataFrame([(f"2024-03-0{1 + i % 2}", t) for i, t in enumerate(lines)], "batch_dt string, line string")
    root = workspace.run_folder(spark, "transfer-test")
    there = copies.transfer_batches(spark, copies.landed_records(feed), f"{root}/there", "|")
    back = copies.transfer_batches(spark, there, f"{root}/back", ",")
    want = [(f"2024-03-0{1 + i % 2}", split(t)) for i, t in enumerate(lines) if t not in ("", "\r")]
    for rows in (there, back):
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(want, key=str)
    assert len(workspace.data_files(spark, f"{root}/there/batch_dt=2024-03-01")) == 1
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        copies.write_batches(there, f"{root}/there")


def test_read_losses(spark):
    rows = [("a", 2, "1,2,3,4"), ("a", 1, '"1,1",2,'), ("a", 3, "1"), ("a", 4, "1,2,3,,5"), ("a", 5, "1,2,3,"),
            ("a", 0, "\r"), ("b", 1, "x"), ("b", 2, "x"), ("c", 1, "")]
    feed = spark.createDataFrame([("f", *r) for r in rows], "feed string, folder string, line_id long, line string")
    found = {r.folder: tuple(r)[2:] for r in copies.read_losses(feed).collect()}
    assert found == {"a": (3, 5, 1, 3, 2), "b": (1, 2, 0, 0, 0)}


def test_one_changed_value_is_found(spark):
    rows = [("a", None), ("a", None), ("b", ' "x", \\'), (None, None), ("\x01", "")]
    source = spark.createDataFrame(rows, "_c0 string, _c1 string")
    path = copies.write_trimmed(source, workspace.run_folder(spark, "content-test"))
    copy = copies.read_trimmed(spark, path, source.columns)
    found = {tuple(r) for r in copies.differing_records(source, copy).collect()}
    assert found == {("b", ' "x", \\', 1, 0), ("b", '"x", \\', 0, 1), ("\x01", "", 1, 0), (None, None, 1, 2)}
    status = copies.reconcile_contents(source, copy).first()
    assert (status.source_rows, status.copy_rows, status.rows_match, status.contents_match) == (5, 5, True, False)
    assert copies.reconcile_contents(source, source.orderBy(F.rand(1))).first().contents_match
    assert copies.differing_records(source, source.repartition(3)).count() == 0


def test_salvage(spark):
    lines = [
        "1,03-01-2024,7,1.50,Toys,Dice,Reno,Nevada,cash",  # nothing to repair
        " 2,03-01-2024, 7 ,1.50,Toys ,Dice,Reno,Nevada,cash\r",
        '3,03-01-2024,7,1.50,"Toys, Kids",Dice,Reno,Nevada,cash',
        "\\N,03-01-2024, 7,1.50,Toys,Dice,Reno,Nevada,cash", "", "x", "4,03-01-2024,7,\t1.50"]
    feed = spark.createDataFrame([(i, "2024-03-01", dt.datetime(2024, 3, 1), t) for i, t in enumerate(lines)],
                                 "line_id long, batch_dt string, landed_at timestamp_ntz, line string")
    found = {r.line_id: tuple(r)[2:] for r in copies.salvaged_transactions(feed).collect()}
    assert found == {
        1: (2, "03-01-2024", 7, 1.5, "toys", "Dice", "Reno", "nevada", "cash", ["txnno", "custno"]),
        2: (3, "03-01-2024", 7, 1.5, "toys, kids", "Dice", "Reno", "nevada", "cash",
            ["category", "product", "city", "state", "spendby"]),
        6: (4, "03-01-2024", 7, 1.5, None, None, None, None, None, ["amount"])}
