"""Report discovery: extract links from listing pages and resolve landing pages to workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sheetmart.functions.web import disposition_file_name, route, succeeded
from sheetmart.marts import AGRI, INDUSTRY, TOTAL
from sheetmart.operators.skew import allow_skew_join_split
from sheetmart.sources.links import extract_landing_targets, extract_report_links
from sheetmart.sources.sites import newest_answers
from sheetmart.sources.tables import read_table, repartition_small_scan


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "listing_pages"), "listing_id"
    )


def anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract industry and economy-wide report links from all listing pages, with their position on the page."""
    return extract_report_links(
        read_listing_pages(spark, data_dir), [INDUSTRY, TOTAL]
    ).drop("file_name")


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract agriculture report links from the file cards on all listing pages, with each card's position."""
    return extract_report_links(read_listing_pages(spark, data_dir), [AGRI]).drop(
        "mart"
    )


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as workbook, landing page, unsupported or failed, adding a file name for workbooks."""
    file_name = disposition_file_name(col("content_disposition"), col("url"))
    return (
        read_table(spark, data_dir, "payloads")
        .withColumn("route", route())
        .select(
            "response_id",
            "url",
            "route",
            when(col("route") == "workbook", file_name).alias("file_name"),
        )
    )


def landing_page_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each landing page one hop to its first workbook link and return the outcome of that request."""
    payloads = read_table(spark, data_dir, "payloads")
    pages = payloads.filter(route() == "page")
    latest_responses = newest_answers(payloads).selectExpr(
        "url AS target_url", "response_id AS target_response_id", "status"
    )
    targets = extract_landing_targets(pages, "response_id").join(
        allow_skew_join_split(latest_responses), "target_url", "left"
    )
    outcome = (
        when(col("target_url").isNull(), "no_link")
        .when(succeeded(), "ok")
        .otherwise("failed")
    )
    return (
        pages.select("response_id")
        .join(targets, "response_id", "left")
        .select(
            "response_id", "target_url", "target_response_id", outcome.alias("outcome")
        )
    )
