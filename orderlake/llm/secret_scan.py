"""Incremental scan for secrets, with a ledger of texts already scanned.

Every distinct text is a blob named by its SHA-256.  The ledger holds the findings of
each blob under each version of the rules.  A scan looks only at blobs that the ledger
lacks for the current rules, appends their findings, and joins the ledger back to all
documents that hold a blob, so copies and unchanged versions are never scanned twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import scratch_path
from orderlake.llm.storage import small_batches, spare_name, stored
from orderlake.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed: the pattern, the
#: group whose length counts, and the least length of a secret.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

_ASSIGN = re.compile(RULES["assign"][0], re.ASCII | re.IGNORECASE)
_NAMES = re.compile("passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
#: A run of these characters is matched whole or not at all, so the least length can be
#: part of the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

LEDGER_SCHEMA = ("blob binary, rule_version string, "
                 "findings array<struct<kind:string,start:int,end:int>>")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by the order of the rules."""
    found = []
    if _NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= RULES["assign"][2]]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    kinds = list(RULES)
    return [(kinds[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "blob": batch["blob"], "rule_version": RULE_VERSION,
            "findings": [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)]
                         for text in batch["text"]]})


def open_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger kept in ``folder``, which starts empty."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER_SCHEMA).parquet(folder)


def scan_texts(docs: DataFrame, ledger_folder: str) -> DataFrame:
    """Findings of every row of ``docs`` (doc_id, text): doc_id, blob, findings.

    Null text counts as empty.  Only one scan may write to a ledger at a time; a scan
    repeated after a failure finds what the first one finished.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select(F.col("doc_id").alias("doc_id"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("blob"))
    known = open_ledger(spark, ledger_folder).where(F.col("rule_version") == RULE_VERSION)
    unseen = blobs.select("blob", "text").dropDuplicates(["blob"]).join(
        known.select("blob"), "blob", "left_anti")
    with small_batches(spark):
        unseen.mapInPandas(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_folder)

    findings = open_ledger(spark, ledger_folder).where(F.col("rule_version") == RULE_VERSION)
    return blobs.select("doc_id", "blob").join(findings.drop("rule_version"), "blob")


def mask_secrets(docs: DataFrame, ledger_folder: str, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping secrets become one mask.

    Texts without secrets, null ones included, stay as they are, and so do all other columns.
    """
    found = stored(scan_texts(docs, ledger_folder).where(F.size("findings") > 0)
                   .select("blob", "findings").dropDuplicates(["blob"]), "secrets-found")

    blob = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    key, spans = spare_name(docs, "_blob"), spare_name(docs, "_findings")
    joined = docs.join(found.select(F.col("blob").alias(key), F.col("findings").alias(spans)), blob == F.col(key), "left")
    text = docs["text"]

    def cover(done: Column, span: Column) -> Column:
        """Copy the text up to the span and put the mask, unless an earlier span covers its start."""
        apart = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.when(apart, F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(spans, start, cover,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return joined.select(*[F.coalesce(masked, text).alias("text") if c == "text" else docs[c] for c in docs.columns])


def joined_spans(findings: str) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger: counts by kind and all spans."""
    found = scan_texts(read_table(spark, folder, "documents"), scratch_path(spark, "secret-ledger"))
    counts = [F.expr(f"cast(size(filter(findings, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(joined_spans("findings"), 256).alias("base_sha256"),
                        joined_spans("findings").alias("spans"))
