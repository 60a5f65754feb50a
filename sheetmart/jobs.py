"""Registry of all jobs. Each job takes a session and a data directory, and returns a DataFrame."""

from sheetmart.models.forecast import lending_forecast
from sheetmart.models.layouts import report_layout_classifier
from sheetmart.models.limits import approx_amount_quantiles
from sheetmart.models.rates import missing_rate_estimates
from sheetmart.models.recovery import recover_unknown_layouts
from sheetmart.models.segments import publisher_segments
from sheetmart.plans.archive.audits import (
    amount_text_parsing,
    approx_cell_profile,
    layout_drift,
    period_label_parsing,
    stated_total_check,
)
from sheetmart.plans.archive.labels import label_mapping, label_spelling_clusters
from sheetmart.plans.archive.lineage import figure_lineage
from sheetmart.plans.archive.loads import (
    agri_mart,
    agri_report_facts,
    bad_value_quarantine,
    industry_mart,
    industry_report_facts,
    total_mart,
    total_report_facts,
)
from sheetmart.plans.archive.sheets import (
    flatten_headers,
    keyword_row_lookup,
    period_blocks,
    period_rates,
    sheet_selection,
    unpivot_industries,
    unpivot_sectors,
    workbook_rates,
)
from sheetmart.plans.sites.alerts import layout_change_alerts
from sheetmart.plans.sites.backfill import warehouse_backfill
from sheetmart.plans.sites.change_feed import read_snapshots, total_change_feed
from sheetmart.plans.sites.discovery import (
    anchor_links,
    card_links,
    landing_page_targets,
    route_responses,
)
from sheetmart.plans.sites.drafts import (
    agri_draft_export,
    industry_draft_export,
    total_draft_load,
)
from sheetmart.plans.sites.fetching import (
    download_versions,
    fetch_reports,
    fetch_uncached,
    fetch_with_retries,
    live_site_crawl,
    recorded_site_crawl,
)
from sheetmart.plans.sites.loads import (
    agri_site_load,
    industry_site_load,
    report_yield_log,
    site_load_rejects,
    total_site_load,
)
from sheetmart.plans.sites.monthly import monthly_load_counts, monthly_run_all
from sheetmart.plans.sites.warehouse_load import monthly_warehouse_load
from sheetmart.plans.sites.workbooks import (
    republished_cell_changes,
    workbook_cells,
    workbook_folder_scan,
)
from sheetmart.plans.staging.loading import (
    append_with_rejects,
    database_append_package,
    database_append_with_fallback,
    load_metrics,
    overlapping_loads,
)
from sheetmart.plans.staging.overlaps import (
    dedup_keep_first,
    dedup_keep_last,
    overlapping_report_groups,
    stale_winner_audit,
)
from sheetmart.plans.staging.sums import (
    complete_year_rollup,
    partial_year_rollup,
    period_totals,
)
from sheetmart.plans.warehouse.comparisons import sector_shares, weighted_rates
from sheetmart.plans.warehouse.history import (
    current_mart_upsert,
    largest_revisions,
    revision_history,
    snapshot_rotation,
)
from sheetmart.plans.warehouse.packages import (
    mart_csv_export,
    mart_sum_audit,
    marts_as_of,
    package_diff,
    package_register,
)
from sheetmart.plans.warehouse.series import (
    amount_outliers,
    lending_growth,
    mart_crosstab,
    series_gaps,
)
from sheetmart.streaming.catalog import stream_report_catalog
from sheetmart.streaming.health import stream_fetch_health
from sheetmart.streaming.records import (
    stream_complete_years,
    stream_last_visited,
    stream_latest_published,
    stream_revision_feed,
)

__all__ = [
    "agri_site_load",
    "industry_site_load",
    "total_site_load",
    "site_load_rejects",
    "report_yield_log",
    "layout_change_alerts",
    "total_change_feed",
    "agri_draft_export",
    "industry_draft_export",
    "total_draft_load",
    "monthly_run_all",
    "monthly_warehouse_load",
    "monthly_load_counts",
    "warehouse_backfill",
    "live_site_crawl",
    "recorded_site_crawl",
    "agri_mart",
    "agri_report_facts",
    "industry_mart",
    "industry_report_facts",
    "total_mart",
    "total_report_facts",
    "period_blocks",
    "period_rates",
    "workbook_rates",
    "bad_value_quarantine",
    "figure_lineage",
    "anchor_links",
    "card_links",
    "fetch_reports",
    "fetch_uncached",
    "fetch_with_retries",
    "route_responses",
    "landing_page_targets",
    "workbook_cells",
    "workbook_folder_scan",
    "download_versions",
    "republished_cell_changes",
    "sheet_selection",
    "flatten_headers",
    "unpivot_industries",
    "unpivot_sectors",
    "keyword_row_lookup",
    "period_label_parsing",
    "amount_text_parsing",
    "label_mapping",
    "layout_drift",
    "stated_total_check",
    "dedup_keep_first",
    "dedup_keep_last",
    "period_totals",
    "complete_year_rollup",
    "partial_year_rollup",
    "stale_winner_audit",
    "append_with_rejects",
    "overlapping_loads",
    "database_append_package",
    "database_append_with_fallback",
    "load_metrics",
    "package_register",
    "read_snapshots",
    "package_diff",
    "snapshot_rotation",
    "current_mart_upsert",
    "revision_history",
    "largest_revisions",
    "marts_as_of",
    "mart_csv_export",
    "mart_sum_audit",
    "series_gaps",
    "lending_growth",
    "sector_shares",
    "weighted_rates",
    "mart_crosstab",
    "amount_outliers",
    "stream_latest_published",
    "stream_last_visited",
    "stream_complete_years",
    "stream_revision_feed",
    "stream_fetch_health",
    "stream_report_catalog",
    "approx_cell_profile",
    "approx_amount_quantiles",
    "label_spelling_clusters",
    "overlapping_report_groups",
    "lending_forecast",
    "report_layout_classifier",
    "missing_rate_estimates",
    "publisher_segments",
    "recover_unknown_layouts",
]
