"""Ingest one mart's figures from the publishers' sites: discover, download, decode and parse the reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.web import request_outcome, route, succeeded
from sheetmart.layouts.base import Layout
from sheetmart.marts import Mart
from sheetmart.operators.quarantine import build_source_rejects
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split
from sheetmart.plans.sites.discovery import read_listing_pages
from sheetmart.sinks.stored import stash
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.sources.decoded import DecodedWorkbookCache
from sheetmart.sources.downloads import DownloadCache, download
from sheetmart.sources.links import (
    LINK_RULES,
    extract_landing_targets,
    extract_report_links,
)
from sheetmart.sources.sites import (
    LANDING_TARGET,
    REPORT,
    RecordedSiteClient,
    SiteClient,
)
from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint


@dataclass(frozen=True)
class Sources:
    pages: DataFrame
    sites: SiteClient
    code_lists: CodeLists

    @classmethod
    def recorded(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read a data directory's listing pages and code lists, with a client that serves its recorded responses."""
        client = RecordedSiteClient(read_table(spark, data_dir, "payloads"))
        return cls(
            read_listing_pages(spark, data_dir),
            client,
            read_code_lists(spark, data_dir),
        )


class IngestionOutputs(NamedTuple):
    """Lazy builders for the ingestion tables that a load persists. Each table has a ``publisher_id`` column."""

    figures: Callable[[], DataFrame]
    links: Callable[[], DataFrame]
    workbooks: Callable[[], DataFrame]
    rejects: Callable[[], DataFrame]


class IngestionResult:
    """The result of ingesting a mart's links. Each file is identified by its content hash, used as its ``source_id``.

    ``visits`` has one row per publisher and linked URL. ``resolved`` has one row per URL, with either the
    ``file_url`` and ``source_id`` it resolves to or a failure reason in ``problem``. The ``decoded`` files are parsed
    eagerly. If URLs resolve to different files over time, ``visits`` and ``resolved`` also have a ``load_date``.
    """

    def __init__(
        self,
        layout: Layout,
        sources: Sources,
        visits: DataFrame,
        resolved: DataFrame,
        decoded: DataFrame,
    ):
        self.layout = layout
        self.visits = visits
        self._pages = sources.pages
        self._code_lists = sources.code_lists
        self._resolved = resolved
        self._rows = prepare_decoded_rows(
            decoded.withColumnRenamed("sha256", "source_id")
        )
        self._readings, self._outcomes = run_concurrently(
            visits.sparkSession,
            lambda: checkpoint(layout.readings(self._rows, self._code_lists)),
            lambda: stash(
                visits.join(
                    resolved,
                    [key for key in ("url", "load_date") if key in resolved.columns],
                )
            ),
        )
        self._visited = self._outcomes.filter("problem IS NULL")

    def findings(self) -> IngestionOutputs:
        return IngestionOutputs(self.figures, self.links, self.workbooks, self.rejects)

    def links(self) -> DataFrame:
        return self.visits.select("publisher_id", "url", "visits")

    def figures(self) -> DataFrame:
        return self.layout.figures(self._visited_facts())

    def rejects(self) -> DataFrame:
        """Return rejects for failed pages, broken links, unreadable files and invalid values, per affected publisher.

        A reject's ``source_id`` is the URL of its page or file.
        """
        broken_links = self._outcomes.filter("problem IS NOT NULL")
        unreadable = build_source_rejects(
            self._rows.filter("error IS NOT NULL"),
            "file",
            lit("unreadable"),
            col("error"),
        )
        parse_rejects = self.layout.rejects(
            self._rows.filter("error IS NULL"), self._readings, self._code_lists
        )
        file_publishers = self._visited.select(
            "source_id", "file_url", "publisher_id"
        ).distinct()
        file_rejects = (
            parse_rejects.unionByName(unreadable)
            .drop("publisher_id")
            .join(file_publishers, "source_id")
        )
        return (
            build_page_rejects(self._pages)
            .unionByName(
                build_source_rejects(
                    _use_url_as_source_id(broken_links),
                    "link",
                    col("problem"),
                    col("url"),
                )
            )
            .unionByName(_use_url_as_source_id(file_rejects))
        )

    def workbooks(self) -> DataFrame:
        """Return ``amount_columns`` per publisher and URL that resolves to a workbook with the expected sheets."""
        matched = self._visited.join(
            allow_skew_join_split(self.layout.workbooks(self._rows, self._code_lists)),
            "source_id",
        )
        return matched.selectExpr(
            "publisher_id", "url", "source_id AS sha256", "amount_columns"
        )

    def yields(self) -> DataFrame:
        """Return ``workbooks`` per link, with counts of its ``facts``, distinct ``months`` and ``published`` figures.

        If a report is linked more than once, its published figures are attributed to the first link visited.
        """
        link_keys = ["listing_id", "link_pos"]
        fact_counts = (
            self._facts()
            .groupBy("source_id")
            .agg(count("*").alias("facts"), count_distinct("period").alias("months"))
        )
        file_stats = self.layout.workbooks(self._rows, self._code_lists).join(
            fact_counts, "source_id", "left"
        )
        monthly_figures = self.layout.traced_figures(self._visited_facts()).filter(
            "period_type = 'month'"
        )
        published_counts = (
            monthly_figures.select("origin.visit.*")
            .groupBy(*link_keys)
            .agg(count("*").alias("published"))
        )
        return (
            extract_report_links(self._pages, [self.layout.mart])
            .join(self._resolved.filter("problem IS NULL"), "url")
            .join(allow_skew_join_split(file_stats), "source_id")
            .join(published_counts, link_keys, "left")
            .select(
                "mart",
                *link_keys,
                "publisher_id",
                "url",
                "amount_columns",
                "facts",
                "months",
                "published",
            )
            .fillna(0)
        )

    def _facts(self) -> DataFrame:
        return self.layout.facts(self._readings, self._code_lists).drop("publisher_id")

    def _visited_facts(self) -> DataFrame:
        return self._facts().join(force_shuffle_join(self._visited), "source_id")


def ingest_reports(
    layout: Layout, sources: Sources, folder: str, cache: DownloadCache | None = None
) -> IngestionResult:
    """Download and parse a mart's reports, using the download ``cache`` if one is given.

    Responses and decoded rows are persisted in ``folder``, so losing an executor does not repeat downloads or
    decoding. Each URL is fetched once, however often it is linked, and only content new to the folder is decoded.
    """

    def fetch(urls: DataFrame, stage: str) -> DataFrame:
        if cache:
            return cache.fetch(urls, sources.sites, stage)
        return download(urls, sources.sites, f"{folder}/answers", stage)

    visits = checkpoint(
        aggregate_visits(
            extract_report_links(sources.pages, [layout.mart]), layout.mart
        )
    )
    files = responses = fetch(visits, REPORT)
    if LINK_RULES[layout.mart.name].follows_landing_pages:
        direct_files = responses.filter(route() == "workbook")
        targets = checkpoint(
            extract_landing_targets(
                responses.filter(route() == "page"), "url", sources.sites.pages_as_sent
            )
        )
        pending_urls = targets.selectExpr("target_url AS url").join(
            direct_files.select("url"), "url", "left_anti"
        )
        files = direct_files.unionByName(fetch(pending_urls, LANDING_TARGET))
        responses = responses.join(targets, "url", "left")
    downloaded = files.filter(succeeded())
    decoded = DecodedWorkbookCache(
        visits.sparkSession, f"{folder}/decoded", layout.sheets
    ).rows_of(downloaded, downloaded)
    return IngestionResult(
        layout,
        sources,
        visits,
        resolve_urls(layout.mart, responses, files, "sha256"),
        decoded,
    )


def build_page_rejects(pages: DataFrame) -> DataFrame:
    """Return one reject for each listing page that failed or fell back to its stale stored copy."""
    is_stale = col("stale") if "stale" in pages.columns else lit(False)
    reason = (
        when(isnull("status"), "no_answer")
        .when(~succeeded(), "http_error")
        .when(is_stale, "stale_copy")
    )
    rejected_pages = pages.filter(reason.isNotNull()).withColumn(
        "source_id", col("url")
    )
    return build_source_rejects(rejected_pages, "page", reason, col("url"))


def prepare_decoded_rows(rows: DataFrame) -> DataFrame:
    """Prepare decoded rows for parsing by a layout.

    ``publisher_id`` is null because a file belongs to every publisher that links to it. An empty sheet's name is
    set to null so that the sheet counts as missing, as it does in the archive.
    """
    sheet_name = when(col("row_idx").isNotNull(), col("sheet_name"))
    return rows.withColumns(
        {"publisher_id": lit(None).cast("bigint"), "sheet_name": sheet_name}
    )


def aggregate_visits(links: DataFrame, mart: Mart) -> DataFrame:
    """Aggregate links to one row per publisher and URL, so repeated links do not duplicate a file's facts in joins."""
    order = LINK_RULES[mart.name].visit_order()
    return links.groupBy("publisher_id", "url").agg(
        F.min(order).alias("first_visit"),
        F.max(order).alias("last_visit"),
        count("*").alias("visits"),
    )


def join_visits_to_files(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the visits that resolved to a file, each with that file's ``source_id``."""
    return visits.join(resolved.filter("problem IS NULL"), "url")


def resolve_urls(
    mart: Mart,
    responses: DataFrame,
    files: DataFrame,
    file_id_expr: str,
    *extra_keys: str,
) -> DataFrame:
    """Resolve URLs to files using the mart's link rules. Landing page targets must already be in ``files``.

    ``file_id_expr`` is the SQL expression for ``source_id``. ``extra_keys`` are additional join keys for matching
    responses to files.
    """
    if LINK_RULES[mart.name].follows_landing_pages:
        return _follow_landing_pages(responses, files, file_id_expr, extra_keys)
    problem = nullif(request_outcome(), lit("ok"))
    resolved = responses.withColumns(
        {"file_url": col("url"), "source_id": expr(file_id_expr), "problem": problem}
    )
    return resolved.select(*extra_keys, "url", "file_url", "source_id", "problem")


def _follow_landing_pages(
    responses: DataFrame, files: DataFrame, file_id_expr: str, extra_keys: Sequence[str]
) -> DataFrame:
    """Resolve each URL by content type: a workbook to itself, and a landing page to its ``target_url`` in ``files``."""
    file_url = expr("coalesce(target_url, url) AS file_url")
    routed = responses.select(
        *extra_keys,
        "url",
        "target_url",
        file_url,
        route().alias("route"),
        request_outcome().alias("outcome"),
    )
    downloaded = files.filter(succeeded()).selectExpr(
        *extra_keys, "url AS file_url", f"{file_id_expr} AS source_id"
    )
    problem = """
        CASE WHEN route = 'failed' THEN outcome
             WHEN route = 'skip' THEN 'not_a_workbook'
             WHEN route = 'page' AND target_url IS NULL THEN 'no_workbook_link'
             WHEN source_id IS NULL THEN 'target_failed' END AS problem
    """
    joined = routed.join(downloaded, [*extra_keys, "file_url"], "left")
    return joined.selectExpr(*extra_keys, "url", "file_url", "source_id", problem)


def _use_url_as_source_id(files: DataFrame) -> DataFrame:
    return files.drop("source_id").withColumnRenamed("file_url", "source_id")
