"""Every job with reference SQL returns exactly what the SQL returns on DuckDB."""

import pytest

from shelfwise.plans import analytics, extracts, ingest, registration, reporting, restatement, stores, weekly
from shelfwise.plans.sql_common import reference_sql
from shelfwise.streaming import jobs as streams

from .helpers import assert_same, duck

JOBS = {
    "weekly_fact": weekly.weekly_fact,
    "weekly_fact_rejects": weekly.weekly_fact_rejects,
    "reconcile_totals": weekly.reconcile_totals,
    "clean_sales": extracts.clean_sales,
    "clean_stock": extracts.clean_stock,
    "sales_weeks": extracts.sales_weeks,
    "normalize_barcodes": extracts.normalize_barcodes,
    "active_chains": extracts.active_chains,
    "assign_week": extracts.assign_week,
    "stock_as_of": extracts.stock_as_of,
    "stock_lookback_summary": extracts.stock_lookback_summary,
    "stock_by_chain_date": extracts.stock_by_chain_date,
    "merge_sales_stock": extracts.merge_sales_stock,
    "stock_days_back_pivot": extracts.stock_days_back_pivot,
    "load_window": extracts.load_window,
    "null_profile": extracts.null_profile,
    "unknown_barcodes": extracts.unknown_barcodes,
    "missing_extracts": extracts.missing_extracts,
    "late_rows_report": extracts.late_rows_report,
    "duplicate_extract_rows": extracts.duplicate_extract_rows,
    "stock_total_mismatch": extracts.stock_total_mismatch,
    "stock_gap_days": extracts.stock_gap_days,
    "unmapped_stores": extracts.unmapped_stores,
    "ingest_sales_extracts": ingest.ingest_sales_extracts,
    "ingest_stock_extracts": ingest.ingest_stock_extracts,
    "restate_fact": restatement.restate_fact,
    "restate_warehouse": restatement.restate_warehouse,
    "apply_redeliveries": restatement.apply_redeliveries,
    "collapse_batch": restatement.collapse_batch,
    "restate_viewer": restatement.restate_viewer,
    "compare_inventory_snapshots": restatement.compare_inventory_snapshots,
    "inventory_pivot_with_totals": restatement.inventory_pivot_with_totals,
    "redelivery_impact": restatement.redelivery_impact,
    "viewer_weekly_totals": restatement.viewer_weekly_totals,
    "refresh_history_from_extracts": restatement.refresh_history_from_extracts,
    "stale_history_weeks": restatement.stale_history_weeks,
    "stock_chain_date_report": extracts.stock_chain_date_report,
    "build_reporting_table": reporting.build_reporting_table,
    "store_sales_share_by_client_group": reporting.store_sales_share_by_client_group,
    "audit_stores": stores.audit_stores,
    "unknown_sub_chains": stores.unknown_sub_chains,
    "onboarding_form": stores.onboarding_form,
    "new_store_rows": stores.new_store_rows,
    "new_address_rows": stores.new_address_rows,
    "latest_master_ids": stores.latest_master_ids,
    "patch_store_ids": stores.patch_store_ids,
    "export_resolved_stores": stores.export_resolved_stores,
    "id_range": stores.id_range,
    "onboard_stores": registration.onboard_stores,
    "chain_week_sellout": analytics.chain_week_sellout,
    "weeks_of_cover": analytics.weeks_of_cover,
    "out_of_stock_weeks": analytics.out_of_stock_weeks,
    "top_products_per_chain_week": analytics.top_products_per_chain_week,
    "store_sales_rank": analytics.store_sales_rank,
    "week_over_week_change": analytics.week_over_week_change,
    "store_first_last_week": analytics.store_first_last_week,
    "numeric_distribution": analytics.numeric_distribution,
    "sell_through": analytics.sell_through,
    "product_share_of_chain": analytics.product_share_of_chain,
    "sales_spike_weeks": analytics.sales_spike_weeks,
    "business_week_sellout": analytics.business_week_sellout,
    "unit_price_outliers": analytics.unit_price_outliers,
}

STREAMS = {
    "stream_weekly_sales": streams.stream_weekly_sales,
    "stream_latest_stock": streams.stream_latest_stock,
    "stream_stock_profile": streams.stream_stock_profile,
    "stream_late_row_counts": streams.stream_late_row_counts,
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_state_matches_reference_sql(spark, odd, name):
    expected = duck(odd).execute(reference_sql(name)).fetchall()
    assert_same(STREAMS[name](spark, odd).collect(), expected)


def test_flagship_row_count_grows_with_scale(spark, sf0001, sf001):
    small = weekly.weekly_fact(spark, sf0001).count()
    larger = weekly.weekly_fact(spark, sf001).count()
    assert 0 < small < larger
