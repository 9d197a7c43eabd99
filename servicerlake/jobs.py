"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from servicerlake.plans import (
    api, cohorts, controls, documents, feeds, fx, history, ingest, landing, pipeline, portfolio, profiles, reports, weekly,
    workbooks,
)
from servicerlake.streaming import activity, delinquency
from servicerlake.streaming import ingest as arrival

_MODULES = (api, cohorts, controls, documents, feeds, fx, history, ingest, landing, pipeline, portfolio, profiles, reports, weekly,
            workbooks)
_RUNNERS = (
    "loan_charge_details api_portfolio_flatten api_key_harvest api_reply_ingest raw_reply_landing "
    "environment_reconciliation field_audit latest_file_per_prefix source_freshness_check report_publish_gate "
    "feed_batch_quorum custody_file_selection report_calendar counsel_document_extract lender_tape_ingest "
    "securitization_ingest servicer_ingest_all_feeds fx_page_rates fx_asof_rate weekly_fx_sales weekly_coupon_rates "
    "header_rule_catalog locate_header_rows grid_trim servicer_csv_ingest database_export_ingest "
    "property_data_ingest custody_inventory_ingest archive_member_ingest trade_finance_ingest "
    "insurance_sheet_extract landed_file_routing landed_file_dates lender_file_classification "
    "distinct_loan_counts approx_distinct_loans channel_percent combined_channel_share day_over_day_balance "
    "originator_product_crosstab status_summary originator_performance formatted_loan_tape purchased_loans_weekly "
    "diligence_split_extracts per_key_workbook_export month_end_snapshot_selection monthly_delinquency "
    "balance_share_legacy delinquency_roll_rates report_section_stack weekly_trend_report daily_funding_dashboard "
    "weekly_volume top_states_weekly rolling_weekly_means rolling_four_week_change year_over_year_weekly "
    "weighted_coupon_weekly risk_score_allocation credit_mix_shares report_date_formats money_percent_parsing "
    "sheet_fallback_selection lender_payoff_extract securitization_exclusions securitization_funding_balance "
    "bi_export_cleanup file_arrival_lag warehouse_line_exposure pipeline_status_transitions "
    "environment_count_history loan_status_history payment_status_comparator portfolio_rollforward "
    "reconciliation_history one_sided_loans_estimate merchant_weekly_report "
    "vintage_delinquency weekly_volume_revisions loan_source_coverage servicer_column_profile"
).split()


def registry() -> dict:
    """Job name -> runner taking ``(spark, tables_dir)``."""
    jobs = {}
    for name in _RUNNERS:
        for module in _MODULES:
            if hasattr(module, name):
                jobs[name] = getattr(module, name)
                break
    jobs["activity_stream_weekly"] = activity.activity_stream_weekly
    jobs["ingest_on_arrival_stream"] = arrival.ingest_on_arrival_stream
    jobs["monthly_delinquency_stream"] = delinquency.monthly_delinquency_stream
    return jobs
