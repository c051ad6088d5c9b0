"""Line-by-line reduction of HTML to visible text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity replacements, applied in this order: nbsp, amp, lt, gt, quot.
ENTITIES = [("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"),
            ("&quot;", '"')]

# Greedy, per line: first opening tag to last closing tag on the line (a line
# holds no newline, so DOTALL only lets "." cross stray carriage returns).
SCRIPT_ON_LINE = r"(?is)<script[^>]*>.*</script>"
STYLE_ON_LINE = r"(?is)<style[^>]*>.*</style>"
# Lazy, across lines: each whole block.
SCRIPT_BLOCK = r"(?is)<script[^>]*>.*?</script>"
STYLE_BLOCK = r"(?is)<style[^>]*>.*?</style>"
TAG = r"<[^>]*>"


def clean_line(line: Column) -> Column:
    """Visible text of one HTML line: scripts, styles and tags removed,
    entities decoded, runs of spaces and tabs collapsed, ends trimmed."""
    out = F.regexp_replace(line, SCRIPT_ON_LINE, "")
    out = F.regexp_replace(out, STYLE_ON_LINE, "")
    out = F.regexp_replace(out, TAG, "")
    for entity, text in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    out = F.regexp_replace(out, r"[ \t]+", " ")
    return F.regexp_replace(out, r"\A | \z", "")


def page_lines(html: Column, multiline: bool = False) -> Column:
    """array<string> of a page's kept text lines, in page order (empty for no HTML)."""
    body = F.coalesce(html, F.lit(""))
    if multiline:
        body = F.regexp_replace(F.regexp_replace(body, SCRIPT_BLOCK, ""), STYLE_BLOCK, "")
    raw = F.split(body, "\n", -1)
    cleaned = F.transform(raw, clean_line)
    return F.filter(cleaned, lambda x: x != "")
