"""Visible text of fetched web pages, keyword filtering and crawl reports.

A page is reduced as an array inside its own row (split, transform, filter),
so extraction needs no shuffle; line numbers are array positions.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.config import frozen
from orderlake.functions.html import page_lines
from orderlake.functions.text import host_of
from orderlake.operators.ordering import global_row_number
from orderlake.sinks.files import write_texts


def fetched_ok(pages: DataFrame) -> DataFrame:
    """Pages whose fetch returned HTTP 200."""
    return pages.where(F.col("http_code") == 200)


def _keyword_hit(col, keyword: str):
    return col.rlike("(?iu)" + keyword)


def extract_page_text(pages: DataFrame, multiline: bool = False) -> DataFrame:
    """``page_id, line_no, line``: visible text lines of pages fetched with code 200."""
    return (fetched_ok(pages)
            .select("page_id", F.posexplode(page_lines(F.col("html"), multiline))
                    .alias("pos", "line"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def filter_keyword(page_lines_df: DataFrame, keyword: str = "") -> DataFrame:
    """Lines where ``keyword`` (a regex) matches, ignoring case; empty keeps all."""
    if not keyword:
        return page_lines_df
    return page_lines_df.where(_keyword_hit(F.col("line"), keyword))


def crawl_report(pages: DataFrame, keyword: str = "", now: datetime | None = None,
                 multiline: bool = False) -> DataFrame:
    """Per page with code 200: url, keyword, time, lines extracted and kept, kept text."""
    crawled_at = now or datetime.now()
    lines = page_lines(F.col("html"), multiline)
    kept = F.filter(lines, lambda x: _keyword_hit(x, keyword)) if keyword else lines
    return (fetched_ok(pages)
            .select("page_id", "url", lines.alias("_all"), kept.alias("_kept"))
            .select("page_id", "url",
                    F.lit(keyword or None).cast("string").alias("keyword"),
                    F.lit(crawled_at).cast("timestamp").alias("crawled_at"),
                    F.size("_all").cast("long").alias("lines_extracted"),
                    F.size("_kept").cast("long").alias("lines_kept"),
                    F.array_join("_kept", "\n").alias("text")))


def page_keyword_counts(pages: DataFrame, keyword: str = "data") -> DataFrame:
    """Per host: pages with code 200, text lines, and lines matching ``keyword``."""
    lines = page_lines(F.col("html"))
    kept = F.filter(lines, lambda x: _keyword_hit(x, keyword)) if keyword else lines
    per_page = fetched_ok(pages).select(host_of(F.col("url")).alias("host"),
                                        F.size(lines).alias("n"), F.size(kept).alias("m"))
    return per_page.groupBy("host").agg(F.count(F.lit(1)).alias("pages"),
                                        F.sum("n").cast("long").alias("lines"),
                                        F.sum("m").cast("long").alias("matching_lines"))


def successive_fetches(pages: DataFrame) -> DataFrame:
    """``page_id, previous_page_id, url``: each successful fetch of a url with the one before it, by
    fetched_at and page_id.

    All fetches are numbered in one range-partitioned order, so a url fetched very often is
    spread over many tasks."""
    keys = fetched_ok(pages).select("url", "fetched_at", "page_id")
    numbered = frozen(global_row_number(keys, ["url", "fetched_at", "page_id"], name="place"))
    before = numbered.select("url", F.col("page_id").alias("previous_page_id"), (F.col("place") + 1).alias("place"))
    return numbered.join(before, ["place", "url"]).select("page_id", "previous_page_id", "url")


def crawl_changes(pages: DataFrame) -> DataFrame:
    """Text lines that appeared or vanished between a successful fetch and the one before it:
    ``page_id, previous_page_id, url, change ('added' or 'removed'), line``.

    Lines are compared as sets.  A digest of each page's set comes first, so that texts
    move only of fetches that differ.
    """
    pairs = frozen(successive_fetches(pages))
    distinct_lines = F.array_distinct(page_lines(F.col("html")))
    digests = fetched_ok(pages).select("page_id", F.sha2(F.array_join(F.array_sort(distinct_lines), "\n"), 256).alias("digest"))
    previous = digests.select(F.col("page_id").alias("previous_page_id"), F.col("digest").alias("previous_digest"))
    differ = frozen(pairs.join(digests, "page_id").join(previous, "previous_page_id")
                    .where("digest <> previous_digest").select(pairs.columns))
    texts = fetched_ok(pages).select("page_id", distinct_lines.alias("now"))
    both = differ.join(texts, "page_id").join(
        texts.select(F.col("page_id").alias("previous_page_id"), F.col("now").alias("before")), "previous_page_id")
    changes = F.array(F.struct(F.lit("added").alias("change"), F.array_except("now", "before").alias("lines")),
                      F.struct(F.lit("removed").alias("change"), F.array_except("before", "now").alias("lines")))
    return both.select(*pairs.columns, F.explode(changes).alias("c")).select(
        *pairs.columns, "c.change", F.explode("c.lines").alias("line"))


def write_crawl_outputs(report: DataFrame, path: str) -> str:
    """One text output per page headed by its url, keyword and time."""
    header = F.concat_ws("\n", F.concat(F.lit("URL: "), F.col("url")),
                         F.concat(F.lit("Keyword: "), F.coalesce(F.col("keyword"), F.lit(""))),
                         F.concat(F.lit("Crawled at: "), F.col("crawled_at").cast("string")),
                         F.lit(""))
    return write_texts(report.select("page_id", F.concat(header, F.lit("\n"), F.col("text")).alias("value")), path, "page_id")


@F.pandas_udf(StringType())
def _composed_lower(lines: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, then in lower case; Spark has no function for the former."""
    return lines.map(lambda line: unicodedata.normalize("NFC", line).lower(), na_action="ignore")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Of each url the last page fetched with code 200, by fetched_at and page_id."""
    last = fetched_ok(pages).groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_last"))
    return pages.join(last.select("_last.page_id"), "page_id", "left_semi")


def index_words(pages: DataFrame) -> DataFrame:
    """``word, page_id, url, occurrences, line_nos``: how often, and on which lines, the current text of each
    url has a word.

    Words are runs of letters, combining marks and digits.  Case and the composition of accents
    don't matter; accents do.
    """
    current = latest_fetches(pages)
    words = F.explode(F.regexp_extract_all(_composed_lower("line"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    found = (extract_page_text(current).select("page_id", "line_no", words.alias("word"))
             .groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("occurrences"),
                                             F.sort_array(F.collect_set("line_no")).alias("line_nos")))
    return found.join(current.select("page_id", "url"), "page_id").select(
        "word", "page_id", "url", "occurrences", "line_nos")


def write_word_index(index: DataFrame, path: str) -> str:
    """Write an index of ``index_words`` in the order of its words, so that the statistics in the files
    let a search skip all others; a very common word spreads over several files."""
    order = ["word", "page_id"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return path


def find_pages(index: DataFrame, text: str) -> DataFrame:
    """``page_id, url, occurrences`` of the indexed pages that have every word of ``text``."""
    folded = unicodedata.normalize("NFC", text).lower()
    marked = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in folded)
    words = sorted(set(marked.split()))
    return (index.where(F.col("word").isin(words)).groupBy("page_id", "url")
            .agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("_words"))
            .where(F.col("_words") == len(words)).drop("_words"))
