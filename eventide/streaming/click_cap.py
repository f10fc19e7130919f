"""The daily click cap on a stream: one counter per user, ad and local day.

The counter decides both which clicks pass and when a warning is due, and a
timer removes it once event time has passed the day's local midnight.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.time import local_day, whole_seconds
from eventide.operators.fraud import DAILY_LIMIT, DAY_OFFSET

DAY_S = 86_400
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CLICK = ["seq", "user_id", "ad_id", "province", "city", "ts"]
_JUDGED = Row(*_CLICK, "passes")


def counting_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with the state store that timers and counters need.

    The store is a setting of a session, and other jobs keep theirs.
    """
    own = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    own.conf.set(_STORE, _ROCKS)
    return own


class DailyCap(StatefulProcessor):
    """Passes a group's first ``limit`` clicks and marks the next one as its warning."""

    def __init__(self, limit: int, day_offset: int):
        self.limit, self.day_offset = limit, day_offset

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "clicks long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen = self.count.get()
        done = seen[0] if seen else 0
        # However many clicks a group has, only those still needed are held.
        first = heapq.nsmallest(self.limit + 1 - done, rows, key=lambda click: (click.ts, click.seq))
        if seen is None:
            self.handle.registerTimer(((key[2] + 1) * DAY_S - self.day_offset) * 1000)
        if first:
            self.count.update((done + len(first),))
        for number, click in enumerate(first, done + 1):
            yield _JUDGED(*(click[name] for name in _CLICK), number <= self.limit)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.count.clear()
        return iter(())

    def close(self) -> None:
        pass


def judged_clicks(clicks: DataFrame, limit: int = DAILY_LIMIT, day_offset=DAY_OFFSET) -> DataFrame:
    """The clicks of a watermarked stream that pass the cap, and the first of each group that doesn't (``passes`` false).

    ``clicks`` has seq, user_id, ad_id, province, city and ts in epoch seconds,
    and comes from a :func:`counting_session`.
    """
    offset = whole_seconds(day_offset)
    day = F.floor((F.col("ts") + F.lit(offset)) / F.lit(DAY_S)).alias("day_no")
    return clicks.select(*_CLICK, "event_time", day).groupBy("user_id", "ad_id", "day_no").transformWithState(
        statefulProcessor=DailyCap(limit, offset), outputMode="append", timeMode="eventTime",
        outputStructType="seq long, user_id long, ad_id long, province string, city string, ts long, passes boolean")


def passing(judged: DataFrame) -> DataFrame:
    return judged.where("passes").select(*_CLICK)


def warnings(judged: DataFrame, limit: int = DAILY_LIMIT, day_offset=DAY_OFFSET) -> DataFrame:
    return judged.where("NOT passes").select("user_id", "ad_id", local_day("ts", whole_seconds(day_offset)).alias("day"), "seq",
                                             F.timestamp_seconds("ts").alias("ts"), F.lit(limit).cast("int").alias("clicks"))
