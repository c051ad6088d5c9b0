"""Web archives of individually compressed records with a shared dictionary.

Each archive file is a sequence of Zstandard frames: first a skippable frame that holds
a dictionary built from records of that file, then one frame per WARC record, so any
record can be read alone and short pages still compress well.  Spark's text writer puts
the frames into files through its commit protocol on any file system it can write; the
separator it needs between rows is an empty skippable frame, which decompressors pass over.

A page whose payload equals that of another page is stored as a revisit of the one with
the smallest id, without its payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import scratch_path
from orderlake.sources.tables import read_table

_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
_EMPTY_FRAME = "P*M\x18\0\0\0\0"

RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload binary")


def _record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the headers of the page but not its payload."""
    name = "none" if pd.isna(page_id) else int(page_id)
    revisit = not pd.isna(refers_to)
    target = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or "urn:page:unknown")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{int(refers_to)}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int = 64_000):
    """A dictionary trained on the samples, or None where they are too few for one."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
                  sample_bytes: int = 6_000_000) -> None:
    """Archive ``pages`` (page_id, url, html) to ``folder``, one file per input partition.

    The dictionary of a file is trained on its first ``sample_bytes`` of records.  Null
    html is an empty payload; of pages with equal payloads those with the smallest id are
    responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select(F.col("page_id").alias("page_id"), F.col("url").alias("url"),
                          html.alias("html"), F.unhex(F.sha1(html)).alias("payload_sha1"))
    repeated = (hashed.groupBy("payload_sha1")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
                .where("pages > 1").drop("pages"))
    linked = hashed.join(repeated, "payload_sha1", "left").select(
        "page_id", "url", "html", F.expr("if(page_id = first_id, null, first_id)").alias("refers_to"))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        records = (_record(*row, date) for batch in batches for row in zip(
            batch["page_id"], batch["url"], batch["html"].map(str.encode), batch["refers_to"]))
        first, held = [], 0
        for record in records:
            first.append(record)
            held += len(record)
            if held >= sample_bytes:
                break
        if not first:
            return
        dictionary = _dictionary(first)
        if dictionary is not None:
            data = dictionary.as_bytes()
            dictionary.precompute_compress(level=3)
            yield pd.DataFrame({"frame": [_DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data]})
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        yield pd.DataFrame({"frame": [compressor.compress(r) for r in first]})
        first.clear()
        group, held = [], 0
        for record in records:
            group.append(compressor.compress(record))
            held += len(record)
            if held >= sample_bytes:
                yield pd.DataFrame({"frame": group})
                group, held = [], 0
        yield pd.DataFrame({"frame": group})

    (linked.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", _EMPTY_FRAME).text(folder))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record of an archive file."""
    import zstandard

    dictionary = None
    if archive[:4] == _DICTIONARY_FRAME:
        end = 8 + int.from_bytes(archive[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(archive[8:end])
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(archive), read_across_frames=True)
    stream = io.BufferedReader(source, 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def _page_of(record_id: str | None) -> int | None:
    name = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if re.fullmatch(r"-?\d+", name) else None


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: page_id, url, payload_bytes and
    payload_digest of the full payload, record_type, refers_to, payload (null for revisits)."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for headers, block in _records(archive):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
                    revisit = headers["warc-type"] == "revisit"
                    rows.append((_page_of(headers["warc-record-id"]), headers["warc-target-uri"], int(size[1]),
                                 headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"],
                                 _page_of(headers.get("warc-refers-to")), None if revisit else payload))
                    held += len(block)
                    if held > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInPandas(parse, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` and return what the archives hold."""
    archive = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).drop("url", "payload")
