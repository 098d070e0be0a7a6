"""Flight legs and emergency alerts from a stream of reports, mended if a late report arrives.

Both are runs of reports without a long silence.  A leg is written once it is closed: when the
stream's clock (the latest report time seen, less the allowed lateness) has passed its last report by
more than the gap.  An alert is written with its first message and grows.  The state of an aircraft
is its runs, not its reports.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor

LEGS = "hex string, start_updated bigint, end_updated bigint, reports bigint, removed boolean"

#: A leg in the state: first and last report time, number of reports, and whether the table holds it like this.
Leg = tuple[int, int, int, bool]


def joined(legs: list[Leg], gap: int) -> list[Leg]:
    """Legs in order, those at most ``gap`` seconds apart made one."""
    done: list[Leg] = []
    for leg in sorted(legs):
        if done and leg[0] - done[-1][1] <= gap:
            start, end, reports, _ = done[-1]
            done[-1] = start, max(end, leg[1]), reports + leg[2], False
        else:
            done.append(leg)
    return done


class FlightLegs(StatefulProcessor):
    """Emits the rows of ``LEGS`` that an upsert by aircraft and start must apply."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle) -> None:
        self.handle = handle
        self.legs = handle.getValueState(
            "legs", "start array<bigint>, end array<bigint>, reports array<bigint>, written array<boolean>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        points = [(at, at, n, False) for at, n in Counter(row["updated"] for row in rows).items()]
        yield from self._write(key[0], points, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._write(key[0], [], timerValues)

    def _write(self, aircraft: str, points: list[Leg], clock) -> Iterator[Row]:
        before = list(zip(*self.legs.get() or ()))
        now = clock.getCurrentWatermarkInMs() // 1000
        after, starts, open_ends = [], set(), []
        for start, end, reports, written in joined(before + points, self.gap):
            closed = end + self.gap < now
            if closed:
                starts.add(start)
                if not written:
                    yield Row(hex=aircraft, start_updated=start, end_updated=end, reports=reports, removed=False)
            else:
                open_ends.append(end)
            after.append((start, end, reports, closed))
        if open_ends:  # one timer is enough: when it expires, all legs are looked at again
            self.handle.registerTimer((min(open_ends) + self.gap + 1) * 1000)
        for start, end, reports, written in before:
            if written and start not in starts:
                yield Row(hex=aircraft, start_updated=start, end_updated=end, reports=reports, removed=True)
        self.legs.update(tuple(map(list, zip(*after))))

    def close(self) -> None:
        pass


ALERTS = "hex string, squawk string, first_updated bigint, last_updated bigint, messages bigint, removed boolean"


class EmergencyAlerts(StatefulProcessor):
    """Emits the rows of ``ALERTS`` that an upsert by aircraft, code and start must apply."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle) -> None:
        self.alerts = handle.getValueState("alerts", "first array<bigint>, last array<bigint>, messages array<bigint>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = [(*alert, True) for alert in zip(*self.alerts.get() or ())]
        points = [(at, at, n, False) for at, n in Counter(row["updated"] for row in rows).items()]
        after = joined(before + points, self.gap)
        starts = {first for first, *_ in after}
        for alerts, removed in ([a for a in after if not a[3]], False), ([a for a in before if a[0] not in starts], True):
            for first, last, messages, _ in alerts:
                yield Row(hex=key[0], squawk=key[1], first_updated=first, last_updated=last, messages=messages, removed=removed)
        self.alerts.update(tuple(map(list, zip(*after)))[:3])

    def close(self) -> None:
        pass
