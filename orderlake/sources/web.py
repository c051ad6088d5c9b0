"""Fetching pages and JSON documents over HTTP (or file:// URLs) on executors.

URLs are spread over tasks by host plus a small salt, so one busy host gets a
bounded number of parallel fetchers and no task holds a host's whole list.
URLs without a host, such as local files, have no server to spare and are
spread over all tasks.
The transport and the sleep are injected: a transport is a callable
``(url, connect_timeout, total_timeout) -> (status_code, body_text, error)``.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import host_of

FETCH_SCHEMA = "url string, http_code int, attempts int, html string, error string"


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


def read_within(response, deadline: float, clock: Callable = time.monotonic) -> bytes | None:
    """The whole body, or None when it isn't complete by ``deadline``, however slowly it comes."""
    parts = []
    read = response.read1 if hasattr(response, "read1") else response.read  # read1 doesn't wait for a full block
    while part := read(65536):
        parts.append(part)
        if clock() > deadline:
            return None
    return b"".join(parts)


def urllib_transport(url: str, connect_timeout: float, total_timeout: float):
    """Fetch with urllib; redirects are not followed; file:// URLs read local files."""
    opener, started = urllib.request.build_opener(_NoRedirect), time.monotonic()
    try:
        with opener.open(url, timeout=min(connect_timeout, total_timeout)) as resp:
            code = int(getattr(resp, "status", None) or 200)
            body = read_within(resp, started + total_timeout)
            return (code, body.decode("utf-8", errors="replace"), None) if body is not None else (
                None, None, f"no complete answer within {total_timeout:g} s")
    except urllib.error.HTTPError as exc:
        return int(exc.code), None, f"HTTP {exc.code}"
    except (urllib.error.URLError, OSError, ValueError) as exc:
        return None, None, str(exc)


def fetch_with_retries(url: str, transport: Callable, retries: int = 3,
                       sleep: Callable = time.sleep, connect_timeout: float = 10.0,
                       total_timeout: float = 30.0) -> tuple:
    """Up to ``retries`` attempts; only 200 succeeds.  Waits 5 s after a 429 and
    1 s after other failures before trying again."""
    code, error = None, None
    for attempt in range(1, retries + 1):
        code, body, error = transport(url, connect_timeout, total_timeout)
        if code == 200:
            return url, 200, attempt, body, None
        if attempt < retries:
            sleep(5 if code == 429 else 1)
    return url, code, retries, None, error or (f"HTTP {code}" if code else "fetch failed")


def _fetch_partition(transport, retries, sleep, connect_timeout, total_timeout):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):  # so few bodies are held at a time
                rows = [fetch_with_retries(u, transport, retries, sleep, connect_timeout,
                                           total_timeout) for u in batch["url"].iloc[at:at + 50]]
                yield pd.DataFrame(rows, columns=["url", "http_code", "attempts", "html", "error"]) \
                    .astype({"http_code": "Int32", "attempts": "Int32"})
    return run


def fetch_pages(urls: DataFrame, transport: Callable = urllib_transport, retries: int = 3,
                sleep: Callable = time.sleep, per_host: int = 4,
                connect_timeout: float = 10.0, total_timeout: float = 30.0) -> DataFrame:
    """``url, http_code, attempts, html, error`` for each row of ``urls`` (column url).

    Persist the result before using it twice: a recomputation would fetch again.
    """
    n = max(1, urls.sparkSession.sparkContext.defaultParallelism)
    host, salt = host_of(F.col("url")), F.xxhash64("url")
    spread = urls.select("url").repartition(
        n, host, F.when(host == "", salt).otherwise(F.pmod(salt, F.lit(per_host))))
    return spread.mapInPandas(
        _fetch_partition(transport, retries, sleep, connect_timeout, total_timeout),
        FETCH_SCHEMA)


def fetch_json(urls: DataFrame, schema: T.StructType | str,
               transport: Callable = urllib_transport, timeout: float = 10.0,
               per_host: int = 4) -> DataFrame:
    """One attempt per URL with a ten-second limit; a failure becomes a row with
    ``error`` and the URL; bodies are parsed with ``schema`` in the JVM.

    Returns ``url, error, data`` where data is the parsed document.
    """
    fetched = fetch_pages(urls, transport, retries=1, sleep=lambda s: None, per_host=per_host,
                          connect_timeout=timeout, total_timeout=timeout)
    parsed = F.from_json(F.col("html"), schema)
    return fetched.select("url", F.when(F.col("http_code") == 200, F.lit(None).cast("string"))
                          .otherwise(F.coalesce("error", F.lit("fetch failed"))).alias("error"),
                          F.when(F.col("http_code") == 200, parsed).alias("data"))
