"""Reference SQL for the reports of :mod:`roadsense.plans.reports`.

Each constant states in plain SQL (DuckDB dialect, over the tables
registered as views ``position_reports``, ``report_lines`` and
``section_zones``) what the report of the same name returns.  They use
ordinary windows over whole keys, a different formulation from the chunked
Spark plans, and serve as test oracles on small data.
"""

SPEED_ALERTS_SQL = """
SELECT time, vid, xway, spd FROM position_reports WHERE spd > 90
"""

SPEED_ALERTS_DEDUPLICATED_SQL = """
SELECT time, vid, xway, spd
FROM (SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM position_reports)
WHERE spd > 90
"""

DEDUP_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos, min(seq) AS seq
FROM position_reports GROUP BY ALL
"""

DUPLICATE_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos,
       count(*) AS copies, count(DISTINCT seq) AS distinct_seq
FROM position_reports GROUP BY ALL HAVING count(*) >= 2
"""

STOP_TEMPLATE = """
WITH src AS ({src}),
w AS (
  SELECT vid, xway, seg, dir, time, pos,
         count(*) OVER k AS n, min(pos) OVER k AS lo, max(pos) OVER k AS hi,
         first_value(time) OVER k AS t1
  FROM src
  WINDOW k AS (PARTITION BY vid, xway, seg, dir ORDER BY {order}
               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT t1 AS time1, time AS time2, vid, xway, seg, dir, pos
FROM w WHERE n = 4 AND lo = hi
"""

STOP_ALERTS_SQL = STOP_TEMPLATE.format(src="SELECT * FROM position_reports",
                                        order="time, seq")
STOP_ALERTS_ARRIVAL_ORDER_SQL = STOP_TEMPLATE.format(src="SELECT * FROM position_reports",
                                                      order="seq")
STOP_ALERTS_DEDUPLICATED_SQL = STOP_TEMPLATE.format(src=DEDUP_REPORTS_SQL, order="time, seq")

STOP_EPISODES_SQL = """
WITH o AS (
  SELECT vid, xway, seg, dir, time, seq, pos,
         lag(pos) OVER (PARTITION BY vid, xway, seg, dir ORDER BY time, seq) AS ppos,
         row_number() OVER (PARTITION BY vid, xway, seg, dir ORDER BY time, seq) AS rn
  FROM position_reports),
r AS (
  SELECT *, sum(CASE WHEN ppos IS NOT DISTINCT FROM pos THEN 0 ELSE 1 END)
            OVER (PARTITION BY vid, xway, seg, dir ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM o)
SELECT vid, xway, seg, dir, min(pos) AS pos, arg_min(time, rn) AS start_time,
       arg_max(time, rn) AS end_time, count(*) AS n_reports, count(*) - 3 AS n_alerts
FROM r GROUP BY vid, xway, seg, dir, run HAVING count(*) >= 4
"""

# Every second that an episode covers, and the stretches of such seconds.
STOP_INCIDENTS_SQL = f"""
WITH e AS ({STOP_EPISODES_SQL}),
s AS (SELECT DISTINCT xway, dir, seg, unnest(range(start_time, end_time + 1)) AS t FROM e),
-- Neighbouring seconds are joined only if one episode covers both.
j AS (SELECT DISTINCT xway, dir, seg, unnest(range(start_time, end_time)) AS t FROM e),
b AS (SELECT s.*, sum(CASE WHEN j.t IS NULL THEN 1 ELSE 0 END)
             OVER (PARTITION BY s.xway, s.dir, s.seg ORDER BY s.t) AS incident
      FROM s LEFT JOIN j ON j.xway = s.xway AND j.dir = s.dir AND j.seg = s.seg AND j.t = s.t - 1)
SELECT e.xway, e.dir, e.seg, min(e.start_time) AS start_time, max(e.end_time) AS end_time,
       count(*) AS episodes, count(DISTINCT e.vid) AS vehicles, min(e.pos) AS min_pos, max(e.pos) AS max_pos
FROM e JOIN b ON b.xway = e.xway AND b.dir = e.dir AND b.seg = e.seg AND b.t = e.start_time
GROUP BY e.xway, e.dir, e.seg, b.incident
"""

STOP_EPISODE_ZONES_SQL = f"""
SELECT z.zone_id, e.*
FROM ({STOP_EPISODES_SQL}) e
JOIN section_zones z ON (z.xway IS NULL OR z.xway = e.xway) AND e.seg BETWEEN z.lo_seg AND z.hi_seg
"""

VEHICLE_TRAJECTORIES_SQL = """
SELECT vid, xway, dir, row_number() OVER k AS n, time, seq, seg, pos,
       lag(time) OVER k AS prev_time, lag(seg) OVER k AS prev_seg, lag(pos) OVER k AS prev_pos
FROM position_reports
WINDOW k AS (PARTITION BY vid, xway, dir ORDER BY time, seq)
"""

LAST_N_REPORTS_SQL = """
SELECT vid, xway, seg, dir, row_number() OVER k AS rank, time,
       first_value(time) OVER f AS first_time, CAST(count(*) OVER f AS INTEGER) AS n_in_window,
       min(pos) OVER f AS min_pos, max(pos) OVER f AS max_pos
FROM position_reports
WINDOW k AS (PARTITION BY vid, xway, seg, dir ORDER BY time, seq),
       f AS (PARTITION BY vid, xway, seg, dir ORDER BY time, seq
             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

ZONE_TAGGED_REPORTS_SQL = """
SELECT time, vid, spd, xway, lane, dir, seg, pos, seq,
       coalesce(seg BETWEEN 52 AND 56, false) AS inside,
       coalesce(seg IN (52, 56), false) AS boundary
FROM position_reports
"""

# Visits of every zone.  Zones come from {zones}, a query with columns
# zone_id, xway, lo_seg, hi_seg, limit_mph, max_gap_s; reports come from
# {src} and are ordered by {order}.  A report opens a visit unless the report just before it in
# the key was inside the same zone and at most max_gap_s earlier.
_VISITS_TEMPLATE = """
WITH z AS ({zones}),
o AS (
  SELECT s.vid, s.xway, s.dir, s.time, s.seg, s.pos,
         row_number() OVER k AS rn, lag(s.seg) OVER k AS pseg, lag(s.time) OVER k AS ptime
  FROM ({src}) s
  WINDOW k AS (PARTITION BY s.vid, s.xway, s.dir ORDER BY {order})),
i AS (
  SELECT z.zone_id, z.lo_seg AS lo, z.hi_seg AS hi, z.limit_mph, o.*,
         CASE WHEN o.pseg BETWEEN z.lo_seg AND z.hi_seg
                   AND (z.max_gap_s IS NULL OR o.time - o.ptime <= z.max_gap_s)
              THEN 0 ELSE 1 END AS opens
  FROM o JOIN z ON (z.xway IS NULL OR z.xway = o.xway) AND o.seg BETWEEN z.lo_seg AND z.hi_seg),
v AS (
  SELECT *, sum(opens) OVER (PARTITION BY zone_id, vid, xway, dir ORDER BY rn
                             ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM i),
e AS (
  SELECT zone_id, vid, xway, dir, visit_no, any_value(lo) AS lo, any_value(hi) AS hi,
         any_value(limit_mph) AS limit_mph,
         arg_min(time, rn) AS start_time, arg_max(time, rn) AS end_time, count(*) AS n_reports,
         min(rn) FILTER (WHERE seg = lo OR seg = hi) AS entry_rn
  FROM v GROUP BY zone_id, vid, xway, dir, visit_no),
ent AS (
  SELECT e.*, v.seg AS entry_seg, v.time AS time1, v.pos AS pos1
  FROM e LEFT JOIN v ON v.zone_id = e.zone_id AND v.vid = e.vid AND v.xway = e.xway
       AND v.dir = e.dir AND v.rn = e.entry_rn),
ex AS (
  SELECT ent.zone_id, ent.vid, ent.xway, ent.dir, ent.visit_no, max(v.rn) AS exit_rn
  FROM ent JOIN v ON v.zone_id = ent.zone_id AND v.vid = ent.vid AND v.xway = ent.xway
       AND v.dir = ent.dir AND v.visit_no = ent.visit_no AND v.rn > ent.entry_rn
       AND v.seg = CASE WHEN ent.entry_seg = ent.lo THEN ent.hi ELSE ent.lo END
  GROUP BY ALL),
visits AS (
  SELECT ent.*, x.time AS time2, x.pos AS pos2
  FROM ent
  LEFT JOIN ex ON ex.zone_id = ent.zone_id AND ex.vid = ent.vid AND ex.xway = ent.xway
       AND ex.dir = ent.dir AND ex.visit_no = ent.visit_no
  LEFT JOIN v x ON x.zone_id = ex.zone_id AND x.vid = ex.vid AND x.xway = ex.xway
       AND x.dir = ex.dir AND x.rn = ex.exit_rn)
"""

_STANDARD_ZONE = ("SELECT 1::BIGINT AS zone_id, NULL::INTEGER AS xway, 52 AS lo_seg, "
                  "56 AS hi_seg, 60.0::DOUBLE AS limit_mph, {gap} AS max_gap_s")
_ALL_ZONES = ("SELECT zone_id, xway, lo_seg, hi_seg, limit_mph, max_gap_s "
              "FROM section_zones")
_SPEED = "abs(pos2 - pos1)::DOUBLE / (time2 - time1) * 2.2369362920544"


def visits_sql(zones: str = _STANDARD_ZONE.format(gap="31::INTEGER"),
               order: str = "time, seq", src: str = "SELECT * FROM position_reports") -> str:
    """Start of a query defining ``visits``: one row per zone visit with
    ``entry_seg, time1, pos1`` and, when it has an exit, ``time2, pos2``."""
    return _VISITS_TEMPLATE.format(zones=zones, order=order, src=src)




ZONE_VISITS_SQL = visits_sql() + """
SELECT vid, xway, dir, visit_no::BIGINT AS visit_no, start_time, end_time, n_reports, entry_seg
FROM visits
"""

ZONE_TRAVERSALS_SQL = visits_sql() + """
SELECT vid, xway, dir, visit_no::BIGINT AS visit_no, entry_seg, time1, pos1, time2, pos2
FROM visits WHERE time2 IS NOT NULL
"""

TRAVERSAL_SPEEDS_SQL = visits_sql() + f"""
SELECT vid, xway, dir, visit_no::BIGINT AS visit_no, time1, time2, pos1, pos2,
       {_SPEED} AS avg_spd
FROM visits WHERE time2 IS NOT NULL AND time2 > time1
"""

INCOMPLETE_TRAVERSALS_SQL = visits_sql() + """
SELECT vid, xway, dir, visit_no::BIGINT AS visit_no, start_time, end_time,
       CASE WHEN entry_seg IS NULL THEN 'no_entry'
            WHEN time2 IS NULL THEN 'no_exit' ELSE 'no_time' END AS reason
FROM visits WHERE entry_seg IS NULL OR time2 IS NULL OR time2 <= time1
"""

ALERTS_SELECT = f"""
SELECT time1, time2, vid, xway, dir, {_SPEED} AS avg_spd
FROM visits WHERE time2 > time1 AND {_SPEED} > limit_mph
"""

SECTION_SPEED_ALERTS_SQL = visits_sql() + ALERTS_SELECT
# A visit is known to be over in the hour of its last report if another report
# of the key follows in that hour, or none could continue it later.
SECTION_CONTROL_LOAD_JOB_SQL = visits_sql() + f""",
ends AS (SELECT vid, xway, dir, visit_no, max(rn) AS last_rn FROM v GROUP BY ALL),
hours AS (SELECT vid, xway, dir, time // 3600 AS hour, max(rn) AS hour_rn FROM o GROUP BY ALL)
SELECT CAST(CASE WHEN last_rn < hour_rn OR end_time + 31 < 3600 * hour + 3600
                      OR hour = (SELECT max(time) // 3600 FROM position_reports)
                 THEN hour ELSE hour + 1 END AS INTEGER) AS load_no,
       time1, time2, vid, xway, dir, {_SPEED} AS avg_spd
FROM visits JOIN ends USING (vid, xway, dir, visit_no) JOIN hours USING (vid, xway, dir)
WHERE hour = end_time // 3600 AND time2 > time1 AND {_SPEED} > limit_mph
"""
SECTION_SPEED_ALERTS_ARRIVAL_ORDER_SQL = visits_sql(order="seq") + ALERTS_SELECT
SECTION_SPEED_ALERTS_NO_GAP_LIMIT_SQL = (
    visits_sql(zones=_STANDARD_ZONE.format(gap="NULL::INTEGER")) + ALERTS_SELECT)

ZONE_SECTION_ALERTS_SQL = visits_sql(zones=_ALL_ZONES) + f"""
SELECT zone_id, time1, time2, vid, xway, dir, {_SPEED} AS avg_spd
FROM visits WHERE time2 > time1 AND {_SPEED} > limit_mph
"""

ZONE_TRAVERSAL_SPEEDS_SQL = visits_sql(zones=_ALL_ZONES) + f"""
SELECT zone_id, vid, xway, dir, time1, pos1, time2, pos2, {_SPEED} AS avg_spd,
       {_SPEED} > limit_mph AS over_limit
FROM visits WHERE time2 > time1
"""

ZONE_VISIT_DURATIONS_SQL = visits_sql(zones=_ALL_ZONES) + """
SELECT zone_id, vid, xway, dir, visit_no::BIGINT AS visit_no, start_time, end_time,
       end_time - start_time AS duration_s, n_reports,
       CASE WHEN entry_seg IS NULL THEN 'no_entry' WHEN time2 IS NULL THEN 'no_exit'
            WHEN time2 <= time1 THEN 'no_time' ELSE 'speed' END AS outcome
FROM visits
"""

SECTION_SPEED_STATS_SQL = visits_sql() + f"""
SELECT xway, dir, count(*) AS traversals,
       count(*) FILTER (WHERE {_SPEED} > 60.0) AS alerts,
       avg({_SPEED}) AS mean_spd, max({_SPEED}) AS max_spd
FROM visits WHERE time2 > time1 GROUP BY xway, dir
"""

LATE_REPORTS_SQL = """
WITH m AS (
  SELECT seq, time, vid, xway, dir,
         max(time) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_seen
  FROM position_reports)
SELECT seq, time, vid, xway, dir, max_seen, max_seen - time AS lateness_s
FROM m WHERE time < max_seen - 30
"""

SEG_POS_MISMATCH_SQL = """
SELECT seq, time, vid, xway, dir, seg, pos, CAST(floor(pos / 1609) AS INTEGER) AS expected_seg
FROM position_reports WHERE seg IS DISTINCT FROM CAST(floor(pos / 1609) AS INTEGER)
"""

REPORT_GAP_PROFILE_SQL = """
WITH g AS (
  SELECT xway, time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq) AS gap_s
  FROM position_reports)
SELECT xway, gap_s, count(*) AS pairs FROM g WHERE gap_s IS NOT NULL GROUP BY ALL
"""

REPORT_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, min({c})::BIGINT AS min_value, "
    f"max({c})::BIGINT AS max_value FROM position_reports"
    for c in ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos", "seq"])

TOP_REPORTING_VEHICLES_SQL = """
WITH c AS (SELECT vid, count(*) AS reports FROM position_reports GROUP BY vid)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, vid) AS INTEGER) AS rnk, vid, reports,
       reports / (SELECT count(*) FROM position_reports)::DOUBLE AS share
FROM c ORDER BY reports DESC, vid LIMIT 10
"""

SEGMENT_TRAFFIC_COUNTS_SQL = """
SELECT xway, dir, seg, CAST(floor(time / 300) * 300 AS INTEGER) AS window_start,
       count(*) AS reports, count(DISTINCT vid) AS vehicles
FROM position_reports GROUP BY ALL
"""

SEGMENT_SPEED_PROFILE_SQL = """
SELECT xway, dir, seg, CAST(floor(time / 300) * 300 AS INTEGER) AS window_start,
       count(*) AS reports,
       count(spd) FILTER (WHERE spd <> 255) AS speeds,
       avg(spd) FILTER (WHERE spd <> 255) AS mean_spd,
       max(spd) FILTER (WHERE spd <> 255) AS max_spd,
       count(spd) FILTER (WHERE spd <> 255 AND spd > 90) AS speeding
FROM position_reports GROUP BY ALL
"""

SPEEDING_HOTSPOTS_SQL = """
SELECT xway, dir, seg, count(*) AS reports, count(*) FILTER (WHERE spd > 90) AS speeding,
       count(*) FILTER (WHERE spd IS NULL) AS null_spd,
       (count(*) FILTER (WHERE spd > 90)) / count(*)::DOUBLE AS share
FROM position_reports GROUP BY ALL
"""

_ALL_ALERTS = (
    "WITH sa AS (" + SPEED_ALERTS_SQL + "), "
    "ca AS (" + SECTION_SPEED_ALERTS_SQL + "), "
    "pa AS (" + STOP_ALERTS_SQL + "), "
    "tagged AS (SELECT 'speed' AS kind, vid, xway, time FROM sa "
    "UNION ALL SELECT 'section', vid, xway, time2 FROM ca "
    "UNION ALL SELECT 'stop', vid, xway, time2 FROM pa)")

VEHICLE_OFFENCE_SUMMARY_SQL = _ALL_ALERTS + """
SELECT vid, count(*) FILTER (WHERE kind = 'speed') AS speed_alerts,
       count(*) FILTER (WHERE kind = 'section') AS section_alerts,
       count(*) FILTER (WHERE kind = 'stop') AS stop_alerts
FROM tagged GROUP BY vid
"""

ALERT_COUNTS_BY_WINDOW_SQL = _ALL_ALERTS + """
SELECT xway, kind, CAST(floor(time / 900) * 900 AS INTEGER) AS window_start, count(*) AS alerts
FROM tagged GROUP BY ALL
"""

RENDER_ALERT_LINES_SQL = (
    "WITH sa AS (" + SPEED_ALERTS_SQL + "), "
    "ca AS (" + SECTION_SPEED_ALERTS_SQL + "), "
    "pa AS (" + STOP_ALERTS_SQL + ") "
    "SELECT 'speed' AS kind, concat_ws(',', time, vid, xway, spd) AS line FROM sa "
    "UNION ALL SELECT 'section', concat_ws(',', time1, time2, vid, xway, dir, "
    "printf('%.2f', avg_spd)) FROM ca "
    "UNION ALL SELECT 'stop', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM pa")

_SPEED_LINE_TIME, _TRACKED_LINE_TIME = (
    f"CAST(floor(CAST(split_part(line, ',', {n}) AS INTEGER) / 900) * 900 AS INTEGER)" for n in (1, 2))
ALERT_PUBLICATION_JOB_SQL = f"""
SELECT CASE WHEN kind = 'speed' THEN {_SPEED_LINE_TIME} ELSE {_TRACKED_LINE_TIME} END AS window_start, kind, line
FROM ({RENDER_ALERT_LINES_SQL})
"""

ALERT_CORRECTION_JOB_SQL = f"""
WITH live AS (
  SELECT 'section' AS kind, concat_ws(',', time1, time2, vid, xway, dir, printf('%.2f', avg_spd)) AS line
  FROM ({SECTION_SPEED_ALERTS_ARRIVAL_ORDER_SQL})
  UNION ALL SELECT 'stop', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM ({STOP_ALERTS_ARRIVAL_ORDER_SQL})),
final AS (SELECT kind, line FROM ({RENDER_ALERT_LINES_SQL}) WHERE kind <> 'speed'),
d AS (SELECT kind, line, 'add' AS change FROM (SELECT * FROM final EXCEPT ALL SELECT * FROM live)
      UNION ALL SELECT kind, line, 'withdraw' FROM (SELECT * FROM live EXCEPT ALL SELECT * FROM final))
SELECT kind, line, change, count(*) AS copies FROM d GROUP BY ALL
"""

# The last report of each time is the predecessor of all at the next time.
SPEED_SENSOR_CHECK_SQL = """
WITH t AS (SELECT vid, xway, dir, time, arg_max(pos, seq) AS pos FROM position_reports GROUP BY ALL),
p AS (SELECT vid, xway, dir, time, lag(time) OVER k AS ptime, lag(pos) OVER k AS ppos
      FROM t WINDOW k AS (PARTITION BY vid, xway, dir ORDER BY time)),
d AS (SELECT vid, abs(spd - abs(r.pos - ppos) / (time - ptime) * 2.2369362920544) AS diff
      FROM position_reports r JOIN p USING (vid, xway, dir, time)
      WHERE spd IS NOT NULL AND time - ptime <= 31)
SELECT vid, count(*) AS compared, avg(diff) AS mean_diff, max(diff) AS max_diff FROM d GROUP BY vid
"""

ORIGIN_DESTINATION_MATRIX_SQL = """
WITH o AS (
  SELECT *, row_number() OVER k AS rn, CASE WHEN time - lag(time) OVER k <= 90 THEN 0 ELSE 1 END AS opens
  FROM position_reports WINDOW k AS (PARTITION BY vid, xway, dir ORDER BY time, seq)),
t AS (SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY rn) AS trip FROM o),
g AS (SELECT vid, xway, dir, trip, arg_min(seg, rn) AS from_seg, arg_max(seg, rn) AS to_seg,
             max(time) - min(time) AS took FROM t GROUP BY ALL)
SELECT xway, dir, from_seg, to_seg, count(*) AS trips, avg(took) AS mean_duration_s
FROM g GROUP BY xway, dir, from_seg, to_seg
"""

# Line validity: trim blanks, tabs and carriage returns; at least eight
# comma-separated fields; each of the first eight, trimmed of blanks and
# tabs, an optional sign and ASCII digits within the 32-bit range.
_PARSED_LINES = """
WITH t AS (
  SELECT src_file, line_no, value,
         regexp_replace(value, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS s
  FROM report_lines),
f AS (
  SELECT *, string_split(s, ',') AS parts FROM t),
g AS (
  SELECT *, list_transform(parts[1:8], lambda x: regexp_replace(x, '^[ \\t]+|[ \\t]+$', '', 'g'))
              AS fields
  FROM f),
h AS (
  SELECT *, list_transform(fields, lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+')
              AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS bad
  FROM g),
p AS (
  SELECT src_file, line_no, value,
         CASE WHEN s = '' THEN 'blank'
              WHEN len(parts) < 8 THEN 'too_few_fields'
              WHEN list_position(bad, true) IS NOT NULL THEN 'bad_field' END AS reason,
         CASE WHEN s <> '' AND len(parts) >= 8 AND list_position(bad, true) IS NOT NULL
              THEN CAST(list_position(bad, true) - 1 AS INTEGER) END AS bad_field,
         TRY_CAST(fields[1] AS INTEGER) AS time, TRY_CAST(fields[2] AS INTEGER) AS vid,
         TRY_CAST(fields[3] AS INTEGER) AS spd, TRY_CAST(fields[4] AS INTEGER) AS xway,
         TRY_CAST(fields[5] AS INTEGER) AS lane, TRY_CAST(fields[6] AS INTEGER) AS dir,
         TRY_CAST(fields[7] AS INTEGER) AS seg, TRY_CAST(fields[8] AS INTEGER) AS pos
  FROM h)
"""

VALIDATE_REPORT_LINES_SQL = _PARSED_LINES + """
SELECT src_file, line_no, value, reason, bad_field FROM p WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_LINES_SQL = _PARSED_LINES + """
SELECT src_file, line_no, time, vid, spd, xway, lane, dir, seg, pos FROM p WHERE reason IS NULL
"""

INGEST_REPORTS_SQL = _PARSED_LINES + """
SELECT src_file, line_no, time, vid, spd, xway, lane, dir, seg, pos FROM p
WHERE src_file NOT IN (SELECT src_file FROM p WHERE reason IS NOT NULL)
"""

FILE_VALIDATION_SUMMARY_SQL = _PARSED_LINES + """
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_invalid_line,
       count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS accepted,
       min(time) FILTER (WHERE reason IS NULL) AS min_time,
       max(time) FILTER (WHERE reason IS NULL) AS max_time
FROM p GROUP BY src_file
"""

_TRACK_LINKS = f"""
WITH RECURSIVE d AS ({DEDUP_REPORTS_SQL}),
pairs AS (
  SELECT a.xway, a.dir, a.seq AS a_seq, a.time AS t1, a.pos AS p1, b.seq AS b_seq, b.time AS t2, b.pos AS p2,
         abs(b.spd - abs(b.pos - a.pos) / (b.time - a.time) * 2.2369362920544::DOUBLE) AS miss
  FROM d a JOIN d b ON a.vid = b.vid AND a.xway = b.xway AND a.dir = b.dir
       AND b.time BETWEEN a.time + 1 AND a.time + 31
       AND CASE WHEN a.dir = 1 THEN b.pos <= a.pos ELSE b.pos >= a.pos END),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a_seq ORDER BY miss, t2 - t1, b_seq) AS of_a,
         row_number() OVER (PARTITION BY b_seq ORDER BY miss, t2 - t1, a_seq) AS of_b
  FROM pairs WHERE miss <= 5),
links AS (SELECT * FROM ranked WHERE of_a = 1 AND of_b = 1)
"""

SHARED_ID_TRACKS_SQL = _TRACK_LINKS + """,
tracks AS (
  SELECT seq, seq AS track_seq, 1::BIGINT AS n FROM d WHERE seq NOT IN (SELECT b_seq FROM links)
  UNION ALL
  SELECT b_seq, track_seq, n + 1 FROM tracks JOIN links ON a_seq = seq)
SELECT vid, xway, dir, time, pos, seq, track_seq, n FROM d JOIN tracks USING (seq)
"""

# Each link is cut at the times at which it passes a segment's or a window's border.
TRAFFIC_FLOW_DENSITY_SQL = _TRACK_LINKS + """,
cuts AS (
  SELECT xway, dir, b_seq, t1, t2, p1, p2, unnest(list_concat(
           [t1::DOUBLE, t2::DOUBLE],
           list_transform(range(t1 // 300 + 1, t2 // 300 + 1), lambda w: w * 300.0::DOUBLE),
           CASE WHEN p1 = p2 THEN []::DOUBLE[] ELSE list_transform(
             range(least(p1, p2) // 1609 + 1, greatest(p1, p2) // 1609 + 1),
             lambda s: t1 + (s * 1609 - p1)::DOUBLE * (t2 - t1) / (p2 - p1)) END)) AS t
  FROM links),
pieces AS (
  SELECT *, lead(t) OVER (PARTITION BY b_seq ORDER BY t) AS till FROM cuts),
placed AS (
  SELECT xway, dir, CAST(floor((p1 + (p2 - p1) * ((t + till) / 2 - t1) / (t2 - t1)) / 1609) AS INTEGER) AS seg,
         CAST(floor((t + till) / 600) * 300 AS INTEGER) AS window_start,
         till - t AS s, abs(p2 - p1) * (till - t) / (t2 - t1) AS m
  FROM pieces WHERE till > t),
cells AS (
  SELECT xway, dir, seg, window_start, sum(s) AS vehicle_s, sum(m) AS vehicle_m
  FROM placed GROUP BY ALL HAVING sum(s) > 0.0001)
SELECT *, vehicle_m / 1609 * 12 AS flow_veh_h, vehicle_s / 300 / 1.609::DOUBLE AS density_veh_km,
       vehicle_m / vehicle_s * 2.2369362920544::DOUBLE AS mean_mph
FROM cells
"""

# Every slow cell with all cells that it reaches; the first of them names the jam.
TRAFFIC_JAMS_SQL = """
WITH RECURSIVE cells AS (
  SELECT xway, dir, seg, time // 60 AS minute, count(*) AS speeds, sum(spd) AS total
  FROM position_reports WHERE spd <> 255 GROUP BY ALL HAVING avg(spd) < 45),
reach AS (
  SELECT xway, dir, seg, minute, seg AS to_seg, minute AS to_minute FROM cells
  UNION
  SELECT r.xway, r.dir, r.seg, r.minute, c.seg, c.minute
  FROM reach r JOIN cells c ON c.xway = r.xway AND c.dir = r.dir
       AND abs(c.seg - r.to_seg) + abs(c.minute - r.to_minute) = 1),
named AS (
  SELECT xway, dir, seg, minute, min((to_minute, to_seg)) AS first FROM reach GROUP BY ALL)
SELECT xway, dir, CAST(first[1] * 60 AS INTEGER) AS start_time, first[2] AS start_seg,
       CAST(max(minute) * 60 + 60 AS INTEGER) AS end_time, min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS cells, sum(total) / sum(speeds) AS mean_spd
FROM named JOIN cells USING (xway, dir, seg, minute) GROUP BY xway, dir, first
"""
