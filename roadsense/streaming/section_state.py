"""State of streaming section control.

One state serves all zones and the many vehicles of a group, so a batch takes a few
calls for each group, not for each of millions of vehicles.  Reports wait, packed,
until the watermark reaches them; see :mod:`roadsense.streaming.packed`.

Reports still to come have event times above the watermark, in whole seconds, and
one that ties with an earlier report arrives after it.  So once the watermark
reaches the second before a report, nothing can precede it: a timer takes it
through the open visits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadsense.functions.columns import MPH_PER_METRE_PER_SECOND
from roadsense.streaming.packed import WaitingReports

#: Stands for a missing part of a key.
NO_KEY = -2**40

KEY = ["vid", "xway", "dir"]
ZONE = "zone_id:bigint,lo:int,hi:int,limit:double,gap:int"
OPEN = (f"visits array<struct<vid:bigint,xway:bigint,dir:bigint,{ZONE},entry_seg:int,entry_time:int,"
        "entry_pos:double,exit_time:int,exit_pos:double,last:int>>")


class SectionControl(WaitingReports):
    """Reports have ``vid, xway, dir, time, tie, seg, pos`` and ``zones``, the zones
    that they lie in as JSON, or null."""

    AHEAD_S = 1

    def init(self, handle) -> None:
        super().init(handle)
        self.open = handle.getValueState("open", OPEN)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        stretch, ready = self._falling_due(timerValues, expiredTimerInfo)
        before = self.open.get() if self.open.exists() else None
        visits: dict[tuple, dict[int, list]] = {}
        for v in before[0] if before else ():
            visits.setdefault(tuple(v[:3]), {})[v[3]] = list(v[3:])
        alerts: list[tuple] = []
        while True:
            if (rows := self._due(stretch, ready)) is not None:
                rows = rows.sort_by([(c, "ascending") for c in (*KEY, "time", "tie")])
                for vehicle, report in _telling(rows, visits):
                    alerts += _passed(vehicle, visits.setdefault(vehicle, {}), report)
            # No report before this time is still to be taken.
            reached = min((stretch + 1) * self.stretch_s, ready)
            for vehicle, own in visits.items():
                for zone in [z for z, v in own.items() if v[4] is not None and v[10] + v[4] < reached]:
                    alerts += _alert(vehicle, own.pop(zone))
            visits = {vehicle: own for vehicle, own in visits.items() if own}
            ends = [v[10] + v[4] for own in visits.values() for v in own.values() if v[4] is not None]
            if reached == ready or not ends:
                break
            stretch += 1
        if ends:
            self._wake(min(ends) + 1)
        if visits:
            self.open.update(([(*vehicle, *v) for vehicle, own in visits.items() for v in own.values()],))
        elif before:
            self.open.clear()
        if alerts:
            yield pd.DataFrame(alerts, columns=["zone_id", "time1", "time2", *KEY, "avg_spd"]).astype(
                {c: "Int32" for c in KEY})


def _table(rows: pd.DataFrame) -> pa.Table:
    tie = pa.string() if rows["tie"].dtype == object else None
    kinds = {**dict.fromkeys(KEY, pa.int64()), "time": pa.int32(), "tie": tie, "seg": pa.int32(),
             "pos": pa.float64(), "zones": pa.string()}
    return pa.table({c: pa.array(rows[c], kind, from_pandas=True) for c, kind in kinds.items()})


@lru_cache(4096)
def _zones(text: str) -> dict[int, tuple]:
    """Zones by number, each with its segments, limit and gap."""
    return {z["zone_id"]: (z["zone_id"], z["lo"], z["hi"], float(z["limit"]), z["gap"]) for z in json.loads(text)}


def _telling(rows: pa.Table, visits: dict) -> Iterator[tuple[tuple, tuple]]:
    """Vehicles and reports that can open, change or end a visit: those inside a
    zone, the next one after each of these, and the first of a vehicle with open
    visits.  All others lie outside while nothing is open."""
    keys = np.stack([rows[c].to_numpy() for c in KEY])
    first = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))
    inside = pc.is_valid(rows["zones"]).to_numpy()
    telling = inside | np.append(False, inside[:-1])
    if visits:
        telling |= first
    taken = rows.filter(pa.array(telling))
    for vid, xway, direction, *report in zip(*(taken[c].to_pylist() for c in (*KEY, "time", "seg", "pos", "zones"))):
        vehicle = vid, xway, direction
        if report[3] is not None or visits.get(vehicle):
            yield vehicle, report


def _passed(vehicle: tuple, visits: dict[int, list], report: tuple) -> list[tuple]:
    """Take a report through its vehicle's open visits, by zone; the alerts of those that it ends."""
    time, seg, pos, zones = report
    inside = _zones(zones) if zones else {}
    ended = [z for z, v in visits.items() if z not in inside or (v[4] is not None and time - v[10] > v[4])]
    alerts = [a for zone in ended for a in _alert(vehicle, visits.pop(zone))]
    for zone, told in inside.items():
        visit = visits.setdefault(zone, [*told, None, None, None, None, None, time])
        _, lo, hi, _, _, entry = visit[:6]
        visit[10] = time
        if entry is None:
            if seg in (lo, hi):
                visit[5:8] = seg, time, pos
        elif seg == (hi if entry == lo else lo):
            visit[8:10] = time, pos
    return alerts


def _alert(vehicle: tuple, visit: list) -> list[tuple]:
    zone, _, _, limit, _, _, time1, pos1, time2, pos2, _ = visit
    if None in (time1, time2, pos1, pos2) or time2 <= time1:
        return []
    speed = abs(pos2 - pos1) / (time2 - time1) * MPH_PER_METRE_PER_SECOND
    return [(zone, time1, time2, *(None if k == NO_KEY else k for k in vehicle), speed)] if speed > limit else []
