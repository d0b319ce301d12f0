"""Each job with reference SQL returns the same rows as that SQL run by DuckDB, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from landfall.plans import (analytics, baskets, customers, history, jobs, monitoring, persons,
                            reference_sql, sales, transactions)

JOBS = {
    "customer_typed_parse": customers.customer_typed_parse,
    "customer_malformed_quarantine": customers.customer_malformed_quarantine,
    "customer_raw_split": customers.customer_raw_split,
    "transaction_text_parse": transactions.transaction_text_parse,
    "transactions_curated": transactions.transactions_curated,
    "customer_latest_snapshot": customers.customer_latest_snapshot,
    "daily_kpi_report": analytics.daily_kpi_report,
    "spend_by_customer": analytics.spend_by_customer,
    "spend_by_category_daily": analytics.spend_by_category_daily,
    "spend_by_state_city": analytics.spend_by_state_city,
    "spend_channel_mix": analytics.spend_channel_mix,
    "monthly_spendby_pivot": analytics.monthly_spendby_pivot,
    "refunds_by_category": analytics.refunds_by_category,
    "category_state_rollup": analytics.category_state_rollup,
    "top_products_per_category": analytics.top_products_per_category,
    "heavy_customers": transactions.heavy_customers,
    "late_transactions": transactions.late_transactions,
    "new_vs_returning_daily": analytics.new_vs_returning_daily,
    "purchase_gaps": analytics.purchase_gaps,
    "running_spend_per_customer": analytics.running_spend_per_customer,
    "customer_rank_in_state": analytics.customer_rank_in_state,
    "monthly_cohort_retention": analytics.monthly_cohort_retention,
    "daily_spend_moving_average": analytics.daily_spend_moving_average,
    "amount_outliers": analytics.amount_outliers,
    "orphan_transactions": analytics.orphan_transactions,
    "customers_without_purchases": analytics.customers_without_purchases,
    "customer_transaction_enrich": analytics.customer_transaction_enrich,
    "spend_by_age_band": analytics.spend_by_age_band,
    "spend_by_profession": analytics.spend_by_profession,
    "customer_lifetime_summary": analytics.customer_lifetime_summary,
    "top_customers_by_spend": analytics.top_customers_by_spend,
    "transaction_duplicate_lines": transactions.transaction_duplicate_lines,
    "batch_landing_lag": transactions.batch_landing_lag,
    "daily_volume_anomalies": transactions.daily_volume_anomalies,
    "delivery_row_counts": monitoring.delivery_row_counts,
    "landing_decoys": monitoring.landing_decoys,
    "dated_file_arrival": monitoring.dated_file_arrival,
    "load_run_summary": monitoring.load_run_summary,
    "missing_load_dates": monitoring.missing_load_dates,
    "stale_staging_appends": monitoring.stale_staging_appends,
    "master_key_violations": customers.master_key_violations,
    "preview_rows": customers.preview_rows,
    "delivery_quality_summary": monitoring.delivery_quality_summary,
    "master_extract_reconciliation": customers.master_extract_reconciliation,
    "transactions_history_rebuild": jobs.transactions_history_rebuild,
    "history_date_range_read": jobs.history_date_range_read,
    "history_partition_text": jobs.history_partition_text,
    "batch_reconciliation": jobs.batch_reconciliation,
    "transactions_load_resume": jobs.transactions_load_resume,
    "age_partition_inventory": jobs.age_partition_inventory,
    "customers_by_age_range": jobs.customers_by_age_range,
    "customer_json_export": jobs.customer_json_export,
    "customer_upsert_merge": customers.customer_upsert_merge,
    "customer_scd2_history": customers.customer_scd2_history,
    "customer_delivery_diff": customers.customer_delivery_diff,
    "customer_duplicate_clusters": customers.customer_duplicate_clusters,
    "late_deliveries": monitoring.late_deliveries,
    "txndate_format_profile": transactions.txndate_format_profile,
    "txnno_conflicts": transactions.txnno_conflicts,
    "value_variants_report": transactions.value_variants_report,
    "column_null_profile": monitoring.column_null_profile,
    "customer_age_drift": customers.customer_age_drift,
    "sales_fact_build": sales.sales_fact_build,
    "daily_sales_restatement": sales.daily_sales_restatement,
    "history_append_audit": history.history_append_audit,
    "customer_merge_duplicates": persons.customer_merge_duplicates,
    "customer_erasure": persons.customer_erasure,
    "products_bought_together": baskets.products_bought_together,
}

SQL = reference_sql.all_queries()


def test_every_reference_query_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    sf_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_dir):
        sf_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    cols, got = spark_rows(JOBS[name](spark, sf_dir))
    want = duck_rows(duck(sf_dir), SQL[name], cols)
    problem = diff(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
