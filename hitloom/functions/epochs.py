"""Time bucketing for epoch seconds.

Producer clocks can emit values far outside the range of Spark's timestamp type, so bucketing uses
integer arithmetic. This also makes it independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitloom.schema import TIMESTAMP_RANGE

BATCH_SECONDS = 300
HOUR = 3_600
DAY = 86_400
UNDATED = "undated"


def floor_to_multiple(seconds: Column | str, width: int) -> Column:
    """Round ``seconds`` down to a multiple of ``width``, toward negative infinity."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - F.pmod(seconds, _positive_literal(width))


def bucket_number(value: Column, width: int) -> Column:
    """Floor-divide ``value`` by ``width``. The result is exact for every 64-bit integer."""
    return F.call_function("div", value, _positive_literal(width)) - (
        value % width < 0
    ).cast("int")


def event_day(seconds: Column) -> Column:
    """Return the UTC date as ``YYYY-MM-DD``, or ``undated`` for out-of-range timestamps."""
    date = F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
    return F.when(seconds.between(*TIMESTAMP_RANGE), date.cast("string")).otherwise(
        UNDATED
    )


def _positive_literal(width: int) -> Column:
    if width <= 0:
        raise ValueError(f"a bucket needs a positive width, not {width}")
    return F.lit(width)
