"""Extract report links from listing pages and landing pages."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from sheetmart.functions.text import has_keyword, has_phrase, strip
from sheetmart.functions.web import (
    WORKBOOK_SUFFIX,
    absolute_url,
    cache_file_name,
    succeeded,
)
from sheetmart.marts import AGRI, INDUSTRY, TOTAL, Mart
from sheetmart.sources.anchors import LINK_FIELDS, page_links
from sheetmart.sources.charsets import decode_page
from sheetmart.sources.parsing import parse_documents


@dataclass(frozen=True)
class LinkRule:
    """Rule for matching, following and ordering the links to a mart's reports.

    Rubrics in ``first_rubrics`` are crawled first, in that order. The rest are crawled oldest first unless
    ``newest_first`` is set. The order determines which of two overlapping reports takes precedence.
    """

    phrase: str
    forbidden: tuple[str, ...] = ()
    in_cards: bool = False
    trust_error_pages: bool = False
    follows_landing_pages: bool = False
    cached_for_the_day: bool = False
    first_rubrics: tuple[int, ...] = ()
    newest_first: bool = False

    def matches(self) -> Column:
        markup_filter = (
            "in_card"
            if self.in_cards
            else "NOT in_card AND plain AND startswith(href, '/')"
        )
        is_match = expr(markup_filter) & has_phrase(
            col("text"), self.phrase, self.forbidden
        )
        return is_match if self.trust_error_pages else is_match & succeeded()

    def visit_order(self) -> Column:
        rubric = col("rubric")
        priority = lit(len(self.first_rubrics))
        for position, priority_rubric in enumerate(self.first_rubrics):
            priority = when(rubric == priority_rubric, position).otherwise(priority)
        rubric_order = -rubric if self.newest_first else rubric
        return struct(
            priority.alias("place"), rubric_order.alias("age"), "listing_id", "link_pos"
        )


# Link rules by mart name. The phrases are the titles under which the reports are published.
LINK_RULES = {
    AGRI.name: LinkRule(
        "Кредиты банковского сектора субъектам предпринимательства",
        forbidden=(
            "по видам экономической деятельности",
            "по расширенной классификации",
        ),
        in_cards=True,
        cached_for_the_day=True,
    ),
    INDUSTRY.name: LinkRule(
        "Кредиты банковского сектора субъектам предпринимательства по видам экономической деятельности",
        trust_error_pages=True,
        first_rubrics=(3, 2, 1, 4),
    ),
    TOTAL.name: LinkRule(
        "Кредиты банковского сектора экономике",
        follows_landing_pages=True,
        newest_first=True,
    ),
}


def extract_report_links(
    pages_df: DataFrame, marts: Sequence[Mart], *extra_cols: str, raw: bool = False
) -> DataFrame:
    """Return one row per link and matching mart, including duplicates, with any ``extra_cols`` from the page.

    Each page is parsed once, from ``html`` or, if ``raw`` is set, from the undecoded ``content`` and ``content_type``.
    """
    links_df = _extract_links(
        pages_df.filter(isnotnull("content" if raw else "html")).drop("url"), raw
    )
    matched_marts = array(
        *(when(LINK_RULES[mart.name].matches(), mart.name) for mart in marts)
    )
    href = expr("coalesce(href, '')")
    return (
        links_df.withColumn("mart", explode(matched_marts))
        .filter("mart IS NOT NULL")
        .select(
            "listing_id",
            "link_pos",
            "mart",
            "publisher_id",
            "rubric",
            strip("text").alias("title"),
            absolute_url(col("site_root"), href).alias("url"),
            cache_file_name(href).alias("file_name"),
            *extra_cols,
        )
    )


def extract_landing_targets(
    pages_df: DataFrame, key_col: str, raw: bool = False
) -> DataFrame:
    """Return the first workbook link as ``target_url`` for each downloaded page that has one.

    Pages are decoded as UTF-8 or, if ``raw`` is set, with the charset they declare.
    """
    body_exprs = (
        ["content", "content_type"]
        if raw
        else ["make_valid_utf8(string(content)) AS html"]
    )
    links_df = _extract_links(
        pages_df.select(key_col, "site_root", *map(expr, body_exprs)), raw
    )
    return (
        links_df.filter(~col("in_card") & has_keyword("href", WORKBOOK_SUFFIX))
        .groupBy(key_col)
        .agg(
            min_by(absolute_url(col("site_root"), col("href")), "link_pos").alias(
                "target_url"
            )
        )
    )


def _extract_links(pages_df: DataFrame, raw: bool) -> DataFrame:
    if raw:
        return parse_documents(
            pages_df,
            "content",
            _parse_raw_page_links,
            LINK_FIELDS,
            along_with=["content_type"],
        )
    return parse_documents(pages_df, "html", page_links, LINK_FIELDS)


def _parse_raw_page_links(
    content: bytes | None, content_type: str | None
) -> Iterator[tuple]:
    """Decode a page and parse its links in one step.

    A separate decoding step would need a second Python worker per task, holding a whole batch of decoded pages.
    """
    return page_links(decode_page(content, content_type))
