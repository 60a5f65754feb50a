"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sheetmart import jobs
from sheetmart.marts import FIGURE_KEY, MARTS
from sheetmart.plans.archive import sql as archive_sql
from sheetmart.plans.sites import sql as sites_sql
from sheetmart.plans.staging import sql as staging_sql
from sheetmart.plans.warehouse import sql as warehouse_sql
from sheetmart.streaming import sql as streaming_sql
from tests.support.ahead import run_jobs_in_background
from tests.support.compare import assert_same_rows, records, run_sql

SQL_BY_JOB = {
    jobs.agri_mart: archive_sql.AGRI_MART,
    jobs.agri_report_facts: archive_sql.AGRI_REPORT_FACTS,
    jobs.industry_mart: archive_sql.INDUSTRY_MART,
    jobs.industry_report_facts: archive_sql.INDUSTRY_REPORT_FACTS,
    jobs.total_mart: archive_sql.TOTAL_MART,
    jobs.total_report_facts: archive_sql.TOTAL_REPORT_FACTS,
    jobs.period_blocks: archive_sql.PERIOD_BLOCKS,
    jobs.period_rates: archive_sql.PERIOD_RATES,
    jobs.workbook_rates: archive_sql.WORKBOOK_RATES,
    jobs.bad_value_quarantine: archive_sql.BAD_VALUE_QUARANTINE,
    jobs.route_responses: sites_sql.ROUTE_RESPONSES,
    jobs.download_versions: sites_sql.DOWNLOAD_VERSIONS,
    jobs.fetch_with_retries: sites_sql.RETRIED_FETCHES,
    jobs.sheet_selection: archive_sql.SHEET_SELECTION,
    jobs.flatten_headers: archive_sql.FLATTEN_HEADERS,
    jobs.unpivot_industries: archive_sql.UNPIVOT_INDUSTRIES,
    jobs.unpivot_sectors: archive_sql.UNPIVOT_SECTORS,
    jobs.keyword_row_lookup: archive_sql.KEYWORD_ROW_LOOKUP,
    jobs.period_label_parsing: archive_sql.PERIOD_LABEL_PARSING,
    jobs.amount_text_parsing: archive_sql.AMOUNT_TEXT_PARSING,
    jobs.label_mapping: archive_sql.LABEL_MAPPING,
    jobs.layout_drift: archive_sql.LAYOUT_DRIFT,
    jobs.stated_total_check: archive_sql.STATED_TOTAL_CHECK,
    jobs.dedup_keep_first: staging_sql.DEDUP_KEEP_FIRST,
    jobs.dedup_keep_last: staging_sql.DEDUP_KEEP_LAST,
    jobs.period_totals: staging_sql.PERIOD_TOTALS,
    jobs.complete_year_rollup: staging_sql.COMPLETE_YEAR_ROLLUP,
    jobs.partial_year_rollup: staging_sql.PARTIAL_YEAR_ROLLUP,
    jobs.stale_winner_audit: staging_sql.STALE_WINNER_AUDIT,
    jobs.append_with_rejects: staging_sql.APPEND_WITH_REJECTS,
    jobs.overlapping_loads: staging_sql.OVERLAPPING_LOADS,
    jobs.database_append_package: staging_sql.DATABASE_APPEND_PACKAGE,
    jobs.load_metrics: staging_sql.LOAD_METRICS,
    jobs.package_register: warehouse_sql.PACKAGE_REGISTER,
    jobs.package_diff: warehouse_sql.PACKAGE_DIFF,
    jobs.snapshot_rotation: warehouse_sql.SNAPSHOT_ROTATION,
    jobs.current_mart_upsert: warehouse_sql.CURRENT_MART_UPSERT,
    jobs.revision_history: warehouse_sql.REVISION_HISTORY,
    jobs.largest_revisions: warehouse_sql.LARGEST_REVISIONS,
    jobs.marts_as_of: warehouse_sql.MARTS_AS_OF,
    jobs.mart_csv_export: warehouse_sql.MART_CSV_EXPORT,
    jobs.mart_sum_audit: warehouse_sql.MART_SUM_AUDIT,
    jobs.series_gaps: warehouse_sql.SERIES_GAPS,
    jobs.lending_growth: warehouse_sql.LENDING_GROWTH,
    jobs.sector_shares: warehouse_sql.SECTOR_SHARES,
    jobs.weighted_rates: warehouse_sql.WEIGHTED_RATES,
    jobs.mart_crosstab: warehouse_sql.MART_CROSSTAB,
    jobs.amount_outliers: warehouse_sql.AMOUNT_OUTLIERS,
    jobs.stream_latest_published: streaming_sql.LATEST_PUBLISHED,
    jobs.stream_last_visited: staging_sql.DEDUP_KEEP_LAST,
    jobs.stream_complete_years: streaming_sql.COMPLETE_YEARS,
    jobs.stream_revision_feed: streaming_sql.REVISION_FEED,
    jobs.stream_fetch_health: streaming_sql.FETCH_HEALTH,
    jobs.overlapping_report_groups: staging_sql.OVERLAPPING_REPORT_GROUPS,
}


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    yield from run_jobs_in_background(spark, data_dir, SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(result_of, data_dir, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_of(job), expected)


def test_lineage_contributions_sum_to_figure_amounts(spark, data_dir):
    lineage_totals_df = (
        jobs.figure_lineage(spark, data_dir)
        .groupBy("mart", *FIGURE_KEY, "amount")
        .agg(
            F.sum("contribution").alias("added"),
            expr(
                "count(*) = count(DISTINCT source_id, sheet_idx, row_idx, col_idx) AS once_each"
            ),
        )
    )
    totals_by_key = {
        tuple(row[name] for name in ("mart", *FIGURE_KEY)): row
        for row in records(lineage_totals_df)
    }
    for mart, job in zip(MARTS, (jobs.agri_mart, jobs.industry_mart, jobs.total_mart)):
        for figure in records(run_sql(SQL_BY_JOB[job], data_dir)):
            key = mart.name, *(
                {"period_type": "month", **figure}[name] for name in FIGURE_KEY
            )
            actual = totals_by_key.pop(
                key, {"amount": 0, "added": 0, "once_each": mart.name == "total"}
            )
            assert actual["once_each"]
            assert [actual["amount"], actual["added"]] == pytest.approx(
                [figure[mart.amount_column]] * 2
            )
    assert not totals_by_key
