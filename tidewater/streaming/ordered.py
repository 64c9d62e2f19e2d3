"""Rules over each key's events in the order of their times, on streams that arrive out of order.

Events are held in keyed state until the watermark has passed them, then go through the rule one
by one, earliest first. What the rule has to remember is state too, so a restarted query goes on
where it stopped. These queries need the RocksDB state store, which ``build_session`` configures.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

Rule = Callable[[list | None, tuple], tuple[list | None, list[tuple]]]


class OrderedRule(StatefulProcessor):
    """Holds events back and hands them to ``rule`` in order. ``rule(memory, event)`` returns what to
    remember, as plain lists, texts and numbers, and the rows to emit."""

    def __init__(self, rule: Rule, event_schema: str, fields: list[str], found: list[str]):
        self.rule, self.event_schema, self.fields, self.found = rule, event_schema, fields, found

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", self.event_schema)
        self.memory = handle.getValueState("memory", "memory string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in (p for p in rows if len(p)):
            events = list(zip(*(part[f].tolist() for f in self.fields)))
            self.held.appendList(events)
            first = min([e[0] for e in events] + ([] if first is None else [first]))
        if first is not None:
            self.handle.registerTimer(int(first) + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        events = sorted(tuple(e) for e in self.held.get())
        ready, rest = [e for e in events if e[0] < passed], [e for e in events if e[0] >= passed]
        if not ready:
            return
        memory, out = json.loads(self.memory.get()[0]) if self.memory.exists() else None, []
        for event in ready:
            memory, found = self.rule(memory, event)
            out += [(*key, *row) for row in found]
        if memory:
            self.memory.update((json.dumps(memory),))
        else:
            self.memory.clear()
        if rest:
            self.held.put(rest)
            self.handle.registerTimer(int(rest[0][0]) + 1)
        else:
            self.held.clear()
        if out:
            yield pd.DataFrame(out, columns=self.found)

    def close(self) -> None:
        pass


def in_order(events: DataFrame, key: str, ts_ms: str, order: str, marks: dict[str, Column], rule: Rule, found: str,
             delay_ms: int, only: str | None = None) -> DataFrame:
    """Applies ``rule`` to each key's events ``(ts_ms, order, *marks)`` by time, then ``order``; the
    marks are true or false for each event, and events without the mark ``only`` just tell the time.
    Emits rows of ``key`` and the columns ``found``. Events
    more than ``delay_ms`` behind the latest one seen are late and ignored."""
    # names with a leading underscore don't reach a stateful processor
    e = events.select(key, F.col(ts_ms).alias(f"{key}__t"), F.col(order).cast("long").alias(f"{key}__order"),
                      *[c.alias(f"{key}__{n}") for n, c in marks.items()], F.timestamp_millis(ts_ms).alias(f"{key}__ts"))
    e = e.withWatermark(f"{key}__ts", f"{delay_ms} milliseconds")
    if only:  # a filter that needs the time stays behind the watermark, which all events move
        e = e.filter(F.when(F.col(f"{key}__ts").isNotNull(), F.col(f"{key}__{only}")))
    held = ", ".join(["t long", "place long", *[f"{n} boolean" for n in marks]])
    schema = f"{key} {events.schema[key].dataType.simpleString()}, {found}"
    names = [c.split()[0] for c in schema.split(", ")]
    fields = e.columns[1:-1]
    return e.groupBy(key).transformWithStateInPandas(OrderedRule(rule, held, fields, names), schema, "Append", "EventTime")


def next_matches(events: DataFrame, key: str, ts_ms: str, order: str, first: Column, second: Column, delay_ms: int) -> DataFrame:
    """Events that fit ``first`` whose very next event of the same key fits ``second``."""
    def rule(memory, event):
        at, place, is_first, is_second = event
        return [place, at] if is_first else None, [(*memory, place, at)] if memory and is_second else []

    return in_order(events, key, ts_ms, order, {"first": first, "second": second}, rule,
                    f"first_{order} long, first_{ts_ms} long, next_{order} long, next_{ts_ms} long", delay_ms)


def followed_by(events: DataFrame, key: str, ts_ms: str, order: str, first: Column, second: Column, within_ms: int, delay_ms: int) -> DataFrame:
    """Each event that fits ``first`` with every later one of its key that fits ``second`` under ``within_ms`` after it."""
    def rule(memory, event):
        at, place, is_first, is_second = event
        waiting = [w for w in memory or [] if at - w[1] < within_ms]
        found = [(*w, place, at) for w in waiting if w[1] < at] if is_second else []
        return waiting + ([[place, at]] if is_first else []), found

    return in_order(events, key, ts_ms, order, {"first": first, "second": second}, rule,
                    f"first_{order} long, first_{ts_ms} long, second_{order} long, second_{ts_ms} long", delay_ms)


def repeated(events: DataFrame, key: str, ts_ms: str, order: str, fits: Column, n: int, delay_ms: int, within_ms: int | None = None) -> DataFrame:
    """Events that fit and begin a run of ``n`` fitting events of their key, others between them
    allowed and runs overlapping; with ``within_ms`` the last comes under this time after the first."""
    def rule(memory, event):
        at, place, _ = event
        run = [*(memory or []), [place, at]]
        complete = len(run) == n
        found = [(*run[0], at)] if complete and (within_ms is None or at - run[0][1] < within_ms) else []
        return run[1:] if complete else run, found

    return in_order(events, key, ts_ms, order, {"fits": fits}, rule, f"first_{order} long, first_{ts_ms} long, last_{ts_ms} long", delay_ms, "fits")


class FirstOfEach(StatefulProcessor):
    """Keeps an id's first event and drops its repeats until ``ttl_ms`` after the kept one."""

    def __init__(self, ts_ms: str, order: str, ttl_ms: int):
        self.ts_ms, self.order, self.ttl_ms = ts_ms, order, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "at long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows))
        if events.empty:
            return
        events = events.sort_values(self.order, kind="stable")
        at, keep = self.kept.get()[0] if self.kept.exists() else None, []
        for now in events[self.ts_ms].tolist():
            keep.append(at is None or now - at >= self.ttl_ms)
            at = now if keep[-1] else at
        if any(keep):
            self.kept.update((int(at),))
            self.handle.registerTimer(int(at) + self.ttl_ms)
            yield events[keep].iloc[:, :-1]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.kept.exists() and self.kept.get()[0] + self.ttl_ms <= timerValues.getCurrentWatermarkInMs():
            self.kept.clear()
        return iter([])

    def close(self) -> None:
        pass


def first_of_each(events: DataFrame, key: str, ts_ms: str, order: str, ttl_ms: int, delay_ms: int) -> DataFrame:
    """``events`` without repeats of a ``key``, which is forgotten exactly ``ttl_ms`` after the event
    that was kept. Events that arrive together go by ``order``."""
    e = events.withColumn(f"{key}__ts", F.timestamp_millis(ts_ms)).withWatermark(f"{key}__ts", f"{delay_ms} milliseconds")
    return e.groupBy(key).transformWithStateInPandas(FirstOfEach(ts_ms, order, ttl_ms), events.schema, "Append", "EventTime")
