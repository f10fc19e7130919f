"""Event time on streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(stream: DataFrame, epoch_col: str, unit: str = "s", delay: str = "0 seconds",
                    out_col: str = "event_time", inclusive: bool = False) -> DataFrame:
    """Event time with a watermark.

    Spark drops rows at or behind the watermark.  Streams that must take rows
    exactly ``delay`` behind the latest pass ``inclusive``: times are whole
    milliseconds, so one more does it.
    """
    if inclusive:
        delay = f"{delay} 1 millisecond"
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return stream.withColumn(out_col, conv(F.col(epoch_col))).withWatermark(out_col, delay)
