"""Per-key state machines over event-time ordered streams (``applyInPandasWithState``).

Rows of a key reach the state function unsorted and spread over
micro-batches.  The function buffers them and releases, in (ts, seq) order,
those at or behind the watermark: a row that is not late cannot come before
them any more.  Released rows drive a small machine whose context (such as
open orders) is kept in the state as JSON.  An
event-time timeout wakes the key when the watermark passes its next deadline
(the earliest buffered row or a window end), and its state is removed as soon
as nothing in it can matter again, so state stays bounded by the open work.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState


class Machine:
    """Base class: override ``step`` (one released event) and ``tick`` (watermark moved)."""

    def __init__(self, key: tuple, ctx: dict | None, params: dict):
        self.key, self.p = key, params
        self.ctx = ctx or {}

    def step(self, ev: list) -> list[tuple]:
        return []

    def tick(self, wm: float) -> list[tuple]:
        return []

    def deadline(self) -> float | None:
        """Epoch ms after which ``tick`` has work, or None."""
        return None

    def idle(self) -> bool:
        return not self.ctx

    def expired(self, wm: float) -> bool:
        return False


class FollowedByMachine(Machine):
    """Each create is paired with the next pay; a gap under ``within`` s is paid.

    Events are [ts, seq, event_type] or [ts, seq, event_type, home]; with a
    home flag (keys split into time buckets, the next bucket's first
    ``within`` seconds copied in as context) only home creates are opened.
    Emits (create_seq, create_ts, status, pay_seq).
    """

    def step(self, ev):
        ts, seq, typ = ev[:3]
        opened = self.ctx.get("o", [])
        if typ == self.p["first"]:
            if len(ev) > 3 and not ev[3]:
                return []
            self.ctx = {"o": opened + [[seq, ts]]}
            return []
        if typ != self.p["then"]:
            return []
        self.ctx = {}
        return [(s, t, "paid", seq) if ts - t < self.p["within"] else (s, t, "timeout", None) for s, t in opened]

    def tick(self, wm):
        opened = self.ctx.get("o", [])
        due = [o for o in opened if wm >= o[1] + self.p["within"]]
        rest = [o for o in opened if wm < o[1] + self.p["within"]]
        self.ctx = {"o": rest} if rest else {}
        return [(s, t, "timeout", None) for s, t in due]

    def deadline(self):
        opened = self.ctx.get("o")
        return min(t for _, t in opened) * 1000 + self.p["within"] * 1000 - 1 if opened else None


def _plain(column: pd.Series) -> list:
    """A column's values as Python's own; numbers that became floats because some are missing are whole again."""
    if column.dtype.kind == "f":
        return [None if v != v else int(v) for v in column.tolist()]
    return column.tolist()


def run_machines(stream: DataFrame, keys: list[str], event_cols: list[str], machine: type[Machine], params: dict,
                 output_schema: str, out_cols: list[str], parts: int = 1024) -> DataFrame:
    """Groups a watermarked stream by ``keys`` and drives one ``machine`` per key.

    ``event_cols`` start with the epoch-seconds time and the seq.  The output
    holds the key columns followed by ``out_cols``.  Most keys have only a few
    events, and calling Python for each key would take far longer than its
    work, so keys are dealt out to ``parts`` groups that keep their states together.
    """
    columns = [*keys, *out_cols]
    width = len(keys)

    def drive(key: tuple, saved: dict, events: list, wm: float) -> tuple[list[tuple], dict | None]:
        """One key's output, and what to keep of it: context, events ahead of the watermark, next deadline."""
        m = machine(key, saved.get("m"), params)
        if m.expired(wm):
            return [], None
        pending = sorted(saved.get("p", []) + events, key=lambda e: (e[0], e[1]))
        ready = [e for e in pending if e[0] <= wm]
        pending = pending[len(ready):]
        out = [row for event in ready for row in m.step(event)]
        out.extend(m.tick(wm))
        if not pending and m.idle():
            return out, None
        due = [d for d in (m.deadline(), pending[0][0] * 1000 - 1 if pending else None) if d is not None]
        return out, {"m": m.ctx, "p": pending, "d": int(min(due))}

    def fn(part: tuple, batches, state: GroupState):
        wm_ms = state.getCurrentWatermarkMs()
        kept = {tuple(key): saved for key, saved in json.loads(state.get[0])} if state.exists else {}
        events: dict[tuple, list] = {key: [] for key, saved in kept.items() if saved["d"] < wm_ms}
        for pdf in batches:
            for row in zip(*(_plain(pdf[name]) for name in [*keys, *event_cols])):
                events.setdefault(row[:width], []).append(list(row[width:]))
        out = []
        for key, new in events.items():
            rows, saved = drive(key, kept.pop(key, {}), new, wm_ms / 1000.0)
            out.extend(key + tuple(row) for row in rows)
            if saved:
                kept[key] = saved
        if kept:
            state.update((json.dumps(list(kept.items())),))
            state.setTimeoutTimestamp(max(min(saved["d"] for saved in kept.values()), wm_ms + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=columns, dtype=object)  # numbers stay whole beside missing ones

    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).alias("_state_part")
    return stream.select("*", part).groupBy("_state_part").applyInPandasWithState(fn, output_schema, "state string", "append",
                                                                                  "EventTimeTimeout")
