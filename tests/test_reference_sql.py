"""Every job with a fixed answer equals its reference SQL run by DuckDB, on clean and odd data."""

from __future__ import annotations

import pytest

from freguesia.plans import churn, customers, orders, pipeline, quality, reports, rfm, staging
from freguesia.streaming import jobs as streaming
from freguesia.plans.reference_sql import reference_sql

from compare import assert_same

JOBS = {
    "stg_customers": staging.run_stg_customers,
    "stg_orders": staging.run_stg_orders,
    "stg_order_items": staging.run_stg_order_items,
    "completed_orders": staging.run_completed_orders,
    "staging_rejects": staging.run_staging_rejects,
    "rfm_base": rfm.run_rfm_base,
    "mart_rfm": rfm.run_mart_rfm,
    "mart_rfm_recent_high": rfm.run_mart_rfm_recent_high,
    "rfm_segment_counts": rfm.run_rfm_segment_counts,
    "rfm_score_matrix": rfm.run_rfm_score_matrix,
    "rfm_segment_profile": rfm.run_rfm_segment_profile,
    "rfm_segment_migration": rfm.run_rfm_segment_migration,
    "customer_order_stats": customers.run_customer_order_stats,
    "customer_item_stats": customers.run_customer_item_stats,
    "customer_product_units": customers.run_customer_product_units,
    "churn_features": churn.run_churn_features,
    "churn_rate": churn.run_churn_rate,
    "churn_rate_by_threshold": churn.run_churn_rate_by_threshold,
    "churn_rate_by_rfm_segment": churn.run_churn_rate_by_rfm_segment,
    "customer_profile": churn.run_customer_profile,
    "signup_cohort_churn": churn.run_signup_cohort_churn,
    "monthly_order_summary": reports.run_monthly_order_summary,
    "category_sales_summary": reports.run_category_sales_summary,
    "top_products_by_units": reports.run_top_products_by_units,
    "state_order_summary": reports.run_state_order_summary,
    "basket_size_distribution": reports.run_basket_size_distribution,
    "order_item_totals": reports.run_order_item_totals,
    "order_total_reconciliation": reports.run_order_total_reconciliation,
    "current_orders": orders.run_current_orders,
    "sales_facts": orders.run_sales_facts,
    "customer_order_gaps": orders.run_customer_order_gaps,
    "cohort_retention": orders.run_cohort_retention,
    "product_affinity_pairs": orders.run_product_affinity_pairs,
    "orphan_orders": quality.run_orphan_orders,
    "orphan_order_items": quality.run_orphan_order_items,
    "items_unknown_product": quality.run_items_unknown_product,
    "duplicate_keys": quality.run_duplicate_keys,
    "exact_duplicate_rows": quality.run_exact_duplicate_rows,
    "nonpositive_amounts": quality.run_nonpositive_amounts,
    "raw_table_row_counts": quality.run_raw_table_row_counts,
    "raw_orders_check": quality.run_raw_orders_check,
    "inactive_customer_count": quality.run_inactive_customer_count,
    "order_status_distribution": quality.run_order_status_distribution,
    "order_timestamp_anomalies": quality.run_order_timestamp_anomalies,
    "shared_email_customers": quality.run_shared_email_customers,
    "customers_without_orders": quality.run_customers_without_orders,
    "orders_before_signup": quality.run_orders_before_signup,
    "item_subtotal_mismatches": quality.run_item_subtotal_mismatches,
    "item_price_mismatches": quality.run_item_price_mismatches,
    "raw_data_quality_summary": quality.run_raw_data_quality_summary,
    "customer_identity_clusters": quality.run_customer_identity_clusters,
    "raw_table_load": pipeline.run_raw_table_load,
    "streaming_order_ingest": streaming.run_streaming_order_ingest,
    "streaming_customer_order_stats": streaming.run_streaming_customer_order_stats,
    "streaming_customer_item_stats": streaming.run_streaming_customer_item_stats,
    "streaming_daily_revenue": streaming.run_streaming_daily_revenue,
    "streaming_rfm_segment_counts": streaming.run_streaming_rfm_segment_counts,
    "streaming_item_enrichment": streaming.run_streaming_item_enrichment,
}

SQL = reference_sql()


def test_every_reference_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, name, folder):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(JOBS[name](spark, tables_dir), tables_dir, SQL[name])
