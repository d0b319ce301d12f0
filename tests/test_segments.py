"""Customer segments: every current customer once, scores in range, inactive exactly
for customers without purchases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from landfall.plans import analytics, customers


def test_segments_cover_every_current_customer(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    seg = analytics.customer_spend_segments(spark, base)
    cur = customers.current_customers(spark, base)
    assert seg.count() == cur.count() == seg.select("id").distinct().count()
    rows = seg.collect()
    allowed = {"champions", "loyal", "new_or_promising", "at_risk", "hibernating", "inactive"}
    assert {r["segment"] for r in rows} <= allowed
    for r in rows:
        if r["segment"] == "inactive":
            assert r["frequency"] == 0 and r["r_score"] is None
        else:
            assert r["frequency"] > 0
            assert all(1 <= r[c] <= 4 for c in ("r_score", "f_score", "m_score"))
    idle = analytics.customers_without_purchases(spark, base).select("id")
    inactive = seg.where(F.col("segment") == "inactive").select("id")
    assert sorted(r[0] for r in idle.collect()) == sorted(r[0] for r in inactive.collect())
