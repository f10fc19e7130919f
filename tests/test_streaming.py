"""Streaming jobs on small landed files built here: closed windows, state machines, restarts.

All rows are invented for the tests.  Each test lands files one by one (one
micro-batch each) and drains them with an available-now trigger.
"""

import time
from datetime import datetime

import pytest
from pyspark.sql import Row
from eventide.sources.tables import schema_of
from eventide.streaming import click_cap

T = 1748822400
END = 4102444800  # a far-future row that advances the watermark past every real window


def land(spark, path, name, *chunks):
    for rows in chunks:
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.02)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_a_group_costs_few_calls_to_its_counter():
    """Every call to a counter leaves Python, so a group makes three at first, and one once it is over its limit."""
    class Counter:
        value, calls = None, 0

        def getValueState(self, name, schema):
            return self

        def get(self):
            self.calls += 1
            return self.value

        def update(self, value):
            self.calls, self.value = self.calls + 1, value

        def registerTimer(self, at):
            self.calls += 1

    counter, cap, clicks = Counter(), click_cap.DailyCap(2, 0), Row("seq", "user_id", "ad_id", "province", "city", "ts")
    cap.init(counter)
    judged = list(cap.handleInputRows((1, 7, 0), iter([clicks(seq, 1, 7, None, None, 9 - seq) for seq in range(5)]), None))
    assert [(row.seq, row.passes) for row in judged] == [(4, True), (3, True), (2, False)] and counter.calls == 3
    assert not list(cap.handleInputRows((1, 7, 0), iter([clicks(9, 1, 7, None, None, 9)]), None)) and counter.calls == 4


ROWS = {"user_behavior": lambda i, t: (i, i, 1, 1, "pv", t), "marketing_events": lambda i, t: (i, "CLICK", "web", t * 1000),
        "ad_clicks": lambda i, t: (i, 1, 1, "p", "c", t), "login_events": lambda i, t: (i, 1, None, "fail", t),
        "behavior_feed": lambda i, t: ("behavior-events", 0, i, datetime(2025, 6, 2), f"1,7,3,pv,{t}"),
        "order_events": lambda i, t: (i, i, "create", "", t)}
