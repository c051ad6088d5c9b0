"""Jobs over fetched web pages (``web_pages``)."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import scratch_path
from orderlake.operators import web as ops
from orderlake.sinks.files import write_parquet
from orderlake.sources.tables import read_table

log = logging.getLogger(__name__)

# A fixed crawl time keeps the registered job's output reproducible.
DEFAULT_CRAWL_TIME = datetime(2025, 1, 1)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def extract_page_text(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Visible text lines of every page fetched with code 200."""
    return ops.extract_page_text(pages(spark, folder), multiline)


def filter_page_keyword(spark: SparkSession, folder: str, keyword: str = "") -> DataFrame:
    """Page text lines matching a keyword (default: all lines)."""
    return ops.filter_keyword(ops.extract_page_text(pages(spark, folder)), keyword)


def crawl_page_text(spark: SparkSession, folder: str, keyword: str = "",
                    now: datetime = DEFAULT_CRAWL_TIME, write: bool = True) -> DataFrame:
    """Crawl report per page; also writes one text output per page and a table of each
    page's line counts beside them."""
    report = ops.crawl_report(pages(spark, folder), keyword, now)
    if write:
        root = scratch_path(spark, "crawl")
        report = spark.read.parquet(write_parquet(report, f"{root}/report"))
        ops.write_crawl_outputs(report, f"{root}/pages")
        write_parquet(report.select("page_id", "url", "lines_extracted", "lines_kept"), f"{root}/line_counts")
        log.info("crawl outputs written to %s", root)
    return report


def page_keyword_counts(spark: SparkSession, folder: str, keyword: str = "data") -> DataFrame:
    """Per host: pages, text lines and lines mentioning 'data'."""
    return ops.page_keyword_counts(pages(spark, folder), keyword)


def crawl_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines that appeared or vanished since the previous successful fetch of the same url."""
    return ops.crawl_changes(pages(spark, folder))


def index_crawled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write a full-text index of the current text of all crawled pages and read it back."""
    path = ops.write_word_index(ops.index_words(pages(spark, folder)), scratch_path(spark, "word-index"))
    return spark.read.parquet(path)


# --- DuckDB statements of the same results ---------------------------------------

PAGE_LINES_CTE = r"""
WITH p AS (SELECT page_id, url, string_split(html, chr(10)) AS ls FROM web_pages WHERE http_code = 200),
e AS (SELECT page_id, url, unnest(ls) AS raw, generate_subscripts(ls, 1) AS i FROM p),
c AS (
  SELECT page_id, url, i,
    regexp_replace(regexp_replace(
      replace(replace(replace(replace(replace(
        regexp_replace(regexp_replace(regexp_replace(raw,
          '(?is)<script[^>]*>.*</script>', ''), '(?is)<style[^>]*>.*</style>', ''), '<[^>]*>', '', 'g'),
        '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
      '[ \t]+', ' ', 'g'), '^ | $', '', 'g') AS line
  FROM e),
pl AS (
  SELECT page_id, url, CAST(ROW_NUMBER() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS line_no, line
  FROM c WHERE line <> '')
"""

EXTRACT_PAGE_TEXT_SQL = PAGE_LINES_CTE + "SELECT page_id, line_no, line FROM pl"

FILTER_PAGE_KEYWORD_SQL = EXTRACT_PAGE_TEXT_SQL

CRAWL_PAGE_TEXT_SQL = PAGE_LINES_CTE + """
SELECT p.page_id, p.url, CAST(NULL AS VARCHAR) AS keyword,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS crawled_at,
  COUNT(pl.line)::BIGINT AS lines_extracted, COUNT(pl.line)::BIGINT AS lines_kept,
  coalesce(string_agg(pl.line, chr(10) ORDER BY pl.line_no), '') AS text
FROM (SELECT page_id, url FROM web_pages WHERE http_code = 200) p
LEFT JOIN pl ON p.page_id = pl.page_id
GROUP BY p.page_id, p.url
"""

PAGE_KEYWORD_COUNTS_SQL = PAGE_LINES_CTE + """
, h AS (SELECT page_id, lower(regexp_extract(url, '://([^/]*)', 1)) AS host
        FROM web_pages WHERE http_code = 200)
SELECT h.host, COUNT(DISTINCT h.page_id)::BIGINT AS pages, COUNT(pl.line)::BIGINT AS lines,
  COUNT(pl.line) FILTER (WHERE regexp_matches(pl.line, '(?i)data'))::BIGINT AS matching_lines
FROM h LEFT JOIN pl ON h.page_id = pl.page_id
GROUP BY h.host
"""
