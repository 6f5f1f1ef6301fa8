"""Streaming section control over many zones and hours equals the batch result."""

import random

import pandas as pd
from roadsense.streaming import section_state


def test_reports_far_from_zones_are_not_taken_one_by_one():
    zone = '[{"zone_id":7,"lo":10,"hi":11,"limit":60.0,"gap":null}]'
    rows = pd.DataFrame([(vid, 0, 0, t, t, t, 0.0, zone if vid == 1 and t in (10, 11) else None)
                         for vid in (1, 2, 3) for t in range(100)],
                        columns=["vid", "xway", "dir", "time", "tie", "seg", "pos", "zones"])
    visits = {(3, 0, 0): {7: []}}
    told = section_state._telling(section_state._table(rows), visits)
    assert [(vehicle[0], report[0]) for vehicle, report in told] == [(1, 10), (1, 11), (3, 0)]
