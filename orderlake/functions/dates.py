"""Date parsing with an explicit format list instead of format inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by HH:mm:ss after a space or a 'T'/'t'.
ISO_DATE_TIME = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ tT]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def parse_iso_timestamp_ntz(text: Column) -> Column:
    """timestamp_ntz for an ISO date or date-time that exists, else null.

    One pattern match checks the shape; the fields then sit at fixed positions.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    matched = text.rlike(ISO_DATE_TIME)
    has_time = F.length(text) > 10
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    year = part(1, 4)
    ts = F.try_make_timestamp_ntz(year, part(6, 2), part(9, 2), hour, minute, second)
    return F.when(matched, F.when((year >= 1) & (second < 60), ts))
