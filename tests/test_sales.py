"""Sales as known at a time, over made-up transactions and customers with rows written by hand."""

from __future__ import annotations

import datetime as dt

from landfall.plans import sales, transactions

FEED = "line_id bigint, batch_dt string, landed_at timestamp_ntz, line string"
# Line, batch, day of March and hour of landing, and what was bought.
LINES = [
    (1, "2024-03-01", 1, 23, "1,03-01-2024,7,10.00,Toys,Dice,Reno,Nevada,cash"),
    (2, "2024-03-01", 1, 23, "2,03-01-2024,7,5.00,Toys,Dice,Reno,Nevada,cash"),
    # Landed days late, but in the first night's batch.
    (3, "2024-03-01", 3, 23, "3,03-01-2024,8,1.00,Toys,Dice,Reno,Nevada,cash"),
    # The next night brings a correction, a copy and a late purchase.
    (4, "2024-03-02", 2, 23, "1,03-01-2024,7,12.50,Toys,Dice,Reno,Nevada,cash"),
    (5, "2024-03-02", 2, 23, "2,03-01-2024,7,5.00, toys ,Dice,Reno,Nevada,cash"),
    (6, "2024-03-02", 2, 23, "4,2024-03-01,8,-2.00,Games,Dice,Reno,Nevada,credit"),
    (7, "2024-03-02", 2, 23, "5,03-02-2024,9,abc,Games,Dice,Reno,Nevada,credit"),
    # Outranked by line 3, which landed later.
    (8, "2024-03-02", 2, 23, "3,03-01-2024,8,100.00,Toys,Dice,Reno,Nevada,cash"),
    # A correction of the date moves a sale to another day.
    (9, "2024-03-04", 4, 23, "5,03-01-2024,9,3.00,Games,Dice,Reno,Nevada,credit"),
    (10, "2024-03-04", 4, 23, "6,,9,3.00,Games,Dice,Reno,Nevada,credit"),
    (11, "no date", 4, 23, ""),
]


def feed(spark):
    return spark.createDataFrame([(i, b, dt.datetime(2024, 3, d, h), t) for i, b, d, h, t in LINES], FEED)


def test_restated_days(spark):
    found = {r.sales_date.day: tuple(r)[1:] for r in sales.restated_days(feed(spark)).collect()}
    assert found == {1: (3, 16.0, 5, 19.5), 2: (1, 0.0, 0, 0.0), 4: (0, 0.0, 0, 0.0)}


def test_changes_of_each_batch(spark):
    rows = sales.batch_changes(feed(spark)).collect()
    found = {(r.batch_dt[-2:], r.txnno): (r.change, r.changed) for r in rows}
    assert found == {
        ("01", 1): ("insert", []), ("01", 2): ("insert", []), ("01", 3): ("insert", []),
        ("02", 1): ("update", ["amount"]), ("02", 4): ("insert", []), ("02", 5): ("insert", []),
        ("04", 5): ("update", ["txn_date", "amount"]), ("04", 6): ("insert", [])}
    last = {r.txnno: r for r in sorted(rows, key=lambda r: r.batch_dt)}
    current = transactions.curate(transactions.typed_transactions_df(feed(spark))).collect()
    values = [c for c in transactions.CURATED_COLUMNS if c != "batch_dt"]
    assert {tuple(last[r.txnno][c] for c in values) for r in current} == {tuple(r[c] for c in values) for r in current}


def test_sales_meet_the_customer_of_their_day(spark):
    def day(n: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2024, 3, n, hour)

    history = spark.createDataFrame(
        [(1, 1, None, 30, "Pilot"), (1, 2, day(5, 9), 31, "Pilot"), (1, 3, day(5, 10), 31, None),
         (2, 1, day(6), 50, "Nurse")],
        "id int, version int, valid_from timestamp_ntz, custage smallint, custprofession string")
    bought = [(1, 4, 1), (2, 5, 1), (3, 9, 1), (4, 5, 2), (5, 6, 2), (6, 6, 3), (7, 6, None), (8, None, 1)]
    sold = spark.createDataFrame([(n, d and day(d).date(), c, 1.0, "toys") for n, d, c in bought],
                                 "txnno int, txn_date date, custno int, amount double, category string")

    def versions(known) -> dict:
        rows = sales.with_customer_of_the_day(sold, known).collect()
        return {r.txnno: (r.version, r.custage, r.custprofession) for r in rows}

    found = versions(history)
    none = (None, None, None)
    assert found == {1: (1, 30, "Pilot"), 2: (3, 31, None), 3: (3, 31, None), 4: none, 5: (1, 50, "Nurse"),
                     6: none, 7: none, 8: none}
    later = spark.createDataFrame([(1, 4, day(8), 32, "Judge")], history.schema)
    changed = versions(history.unionByName(later))
    assert {n for n in found if changed[n] != found[n]} == {3}  # only the sale after the delivery
