"""Registry of all jobs, exported under their CLI command names."""

from hearthline.models.forecast import inflow_forecast
from hearthline.models.housing_exit import housing_exit_model
from hearthline.models.length_of_stay import length_of_stay_model
from hearthline.models.reason_suggestions import exit_reason_suggestions
from hearthline.models.return_risk import return_risk_model
from hearthline.models.service_use import service_use_clusters
from hearthline.plans.changes.audits import (
    data_entry_lag,
    extract_snapshot_diff,
    monthly_metrics_restatement,
)
from hearthline.plans.changes.client_table import client_history_refresh
from hearthline.plans.changes.current import enrollment_upsert
from hearthline.plans.changes.versions import enrollment_versions
from hearthline.plans.clients.active_lists import (
    combined_active_list,
    longest_waiting_clients,
    roster_month_changes,
    stale_open_enrollments,
)
from hearthline.plans.clients.case_files import (
    client_first_identification,
    client_history_lookup,
    youth_aging_out,
)
from hearthline.plans.clients.chronic import (
    chronic_enrollments,
    chronic_overlay,
    chronic_source_agreement,
    chronic_status_at_entry,
)
from hearthline.plans.clients.erasure import client_erasure
from hearthline.plans.estimates.audit_sample import case_audit_sample
from hearthline.plans.estimates.distinct_clients import (
    approx_clients_served,
    approx_program_overlap,
)
from hearthline.plans.estimates.distributions import (
    approx_shared_case_numbers,
    approx_stay_quantiles,
)
from hearthline.plans.flows.census import daily_program_census
from hearthline.plans.flows.enrollment_flows import (
    flow_reconciliation,
    housing_backlog_by_month,
    metrics_by_month,
    rolling_flow_trends,
    subpopulation_flows_by_month,
)
from hearthline.plans.flows.people_flows import (
    entry_cohort_retention,
    families_and_children_by_month,
    household_level_flows,
    person_level_flows,
)
from hearthline.plans.identity.linkage import probabilistic_client_linkage
from hearthline.plans.identity.near_names import similar_client_pairs
from hearthline.plans.identity.networks import (
    duplicate_client_clusters,
    household_networks,
)
from hearthline.plans.identity.person_metrics import resolved_person_metrics
from hearthline.plans.intake.closing import month_end_close
from hearthline.plans.intake.consolidation import extract_consolidation
from hearthline.plans.intake.headers import csv_header_audit
from hearthline.plans.intake.importing import collect_csv_files, import_csv_export
from hearthline.plans.intake.loading import csv_extract_ingest, csv_extract_rejects
from hearthline.plans.intake.reports import (
    chronic_overlay_from_csv,
    csv_pool_report_export,
    extra_columns_report,
    report_from_csv,
    report_from_resaved_exports,
)
from hearthline.plans.intake.resaved import date_format_audit, import_resaved_exports
from hearthline.plans.intake.side_files import csv_chronic_clients, csv_chronic_import
from hearthline.plans.journeys.episodes import (
    chronic_review_candidates,
    homeless_episodes,
    overlapping_enrollments,
)
from hearthline.plans.journeys.returns import (
    inflow_by_prior_exit,
    returns_after_housing,
)
from hearthline.plans.journeys.transfers import transfer_chains
from hearthline.plans.journeys.transitions import (
    eventual_housing_probability,
    program_transitions,
)
from hearthline.plans.outcomes.comparisons import (
    housing_equity_breakdown,
    program_scorecard,
    score_band_outcomes,
)
from hearthline.plans.outcomes.waiting_times import (
    days_to_housing_percentiles,
    time_to_housing_curve,
)
from hearthline.plans.quality.consistency import (
    client_attribute_conflicts,
    duplicate_enrollment_audit,
)
from hearthline.plans.quality.household_rules import (
    household_rule_comparison,
    youth_household_sizes,
)
from hearthline.plans.quality.lookups import exit_lookup_impact, unmapped_reasons
from hearthline.plans.quality.profiling import column_completeness, value_frequencies
from hearthline.plans.quality.repair import extract_code_repair
from hearthline.plans.quality.roster_gaps import (
    roster_hindsight_audit,
    roster_metric_gaps,
)
from hearthline.plans.quality.validation import enrollment_validation
from hearthline.plans.reports.backfill import roster_backfill
from hearthline.plans.reports.history import returns_by_household_type
from hearthline.plans.reports.monthly import (
    composition_monthly_metrics,
    composition_monthly_roster,
    pool_classified_enrollments,
    pool_monthly_metrics,
    pool_monthly_roster,
    shelter_monthly_metrics,
    shelter_monthly_roster,
    strict_pool_monthly_metrics,
    strict_pool_monthly_roster,
)
from hearthline.plans.reports.pseudonyms import pseudonymized_roster_export
from hearthline.plans.reports.public_counts import public_counts_release
from hearthline.streaming.alerts import stream_chronic_alerts, stream_return_alerts
from hearthline.streaming.client_status import stream_client_status
from hearthline.streaming.counters import (
    stream_active_caseload,
    stream_daily_change_counts,
    stream_monthly_flows,
)
from hearthline.streaming.intake import stream_csv_intake

__all__ = [
    "approx_clients_served",
    "approx_program_overlap",
    "approx_shared_case_numbers",
    "approx_stay_quantiles",
    "case_audit_sample",
    "chronic_enrollments",
    "chronic_overlay",
    "chronic_overlay_from_csv",
    "chronic_review_candidates",
    "chronic_source_agreement",
    "chronic_status_at_entry",
    "client_attribute_conflicts",
    "client_erasure",
    "client_first_identification",
    "client_history_lookup",
    "client_history_refresh",
    "collect_csv_files",
    "column_completeness",
    "combined_active_list",
    "composition_monthly_metrics",
    "composition_monthly_roster",
    "csv_chronic_clients",
    "csv_chronic_import",
    "csv_extract_ingest",
    "csv_extract_rejects",
    "csv_header_audit",
    "csv_pool_report_export",
    "daily_program_census",
    "data_entry_lag",
    "date_format_audit",
    "days_to_housing_percentiles",
    "duplicate_client_clusters",
    "duplicate_enrollment_audit",
    "enrollment_upsert",
    "enrollment_validation",
    "enrollment_versions",
    "entry_cohort_retention",
    "eventual_housing_probability",
    "exit_lookup_impact",
    "exit_reason_suggestions",
    "extra_columns_report",
    "extract_code_repair",
    "extract_consolidation",
    "extract_snapshot_diff",
    "families_and_children_by_month",
    "flow_reconciliation",
    "homeless_episodes",
    "household_level_flows",
    "household_networks",
    "household_rule_comparison",
    "housing_backlog_by_month",
    "housing_equity_breakdown",
    "housing_exit_model",
    "import_csv_export",
    "import_resaved_exports",
    "inflow_by_prior_exit",
    "inflow_forecast",
    "length_of_stay_model",
    "longest_waiting_clients",
    "metrics_by_month",
    "month_end_close",
    "monthly_metrics_restatement",
    "overlapping_enrollments",
    "person_level_flows",
    "pool_classified_enrollments",
    "pool_monthly_metrics",
    "pool_monthly_roster",
    "probabilistic_client_linkage",
    "program_scorecard",
    "program_transitions",
    "pseudonymized_roster_export",
    "public_counts_release",
    "report_from_csv",
    "report_from_resaved_exports",
    "resolved_person_metrics",
    "return_risk_model",
    "returns_after_housing",
    "returns_by_household_type",
    "rolling_flow_trends",
    "roster_backfill",
    "roster_hindsight_audit",
    "roster_metric_gaps",
    "roster_month_changes",
    "score_band_outcomes",
    "service_use_clusters",
    "shelter_monthly_metrics",
    "shelter_monthly_roster",
    "similar_client_pairs",
    "stale_open_enrollments",
    "stream_active_caseload",
    "stream_chronic_alerts",
    "stream_client_status",
    "stream_csv_intake",
    "stream_daily_change_counts",
    "stream_monthly_flows",
    "stream_return_alerts",
    "strict_pool_monthly_metrics",
    "strict_pool_monthly_roster",
    "subpopulation_flows_by_month",
    "time_to_housing_curve",
    "transfer_chains",
    "unmapped_reasons",
    "value_frequencies",
    "youth_aging_out",
    "youth_household_sizes",
]
