"""Reference SQL (DuckDB dialect) that states what the jobs return.

Each constant is one self-contained query over the raw tables registered as
views under their names (``traffic_counts``, ``weather_log``,
``authority_list``, ``region_list``).  The tests run them next to the Spark
jobs and compare the results row for row.  They are written the plain way:
``ASOF`` joins for the nearest report, ``UNION ALL`` for the unpivot, and
``list_reduce`` for the Java string hash.
"""

from __future__ import annotations

_MEASURES = [
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
    "all_motor_vehicles",
]

_JAVA_HASH = (
    "(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)"
)


def _java_hash(col: str) -> str:
    units = (
        f"flatten(list_transform(string_split({col}, ''), lambda c: CASE WHEN unicode(c) > 65535 "
        "THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
        "ELSE [unicode(c)] END))"
    )
    h = f"list_reduce({units}, lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)"
    return f"CAST({_JAVA_HASH.replace('h', '(' + h + ')')} AS INTEGER)"


_MEASURE_NULL = " OR ".join(f"{m} IS NULL" for m in _MEASURES)

COUNTS_CTE = f"""
c0 AS (
  SELECT *,
    coalesce(local_authoirty_ons_code, local_authority_ons_code) AS authority,
    CASE WHEN regexp_full_match(substr(count_date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(substr(count_date, 1, 10), '%Y-%m-%d') END AS cday
  FROM traffic_counts
),
counts AS (
  SELECT *,
    CASE WHEN cday IS NOT NULL AND hour BETWEEN 0 AND 23
         THEN CAST(epoch(cday) AS BIGINT) + hour * 3600 END AS t,
    CASE WHEN authority IS NULL THEN 'authority'
         WHEN cday IS NULL THEN 'date'
         WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'hour'
         WHEN {_MEASURE_NULL} THEN 'measure' END AS reason
  FROM c0
),
valid AS (SELECT * FROM counts WHERE reason IS NULL),
slots AS (SELECT DISTINCT authority, t FROM valid)
"""

LINES_CTE = """
l0 AS (
  SELECT line_no, value, received_at, string_split(rtrim(value, ' '), ' ') AS tok FROM weather_log
),
l1 AS (
  SELECT *, len(tok) AS n,
    CASE WHEN regexp_full_match(tok[7], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(tok[7], '%d/%m/%Y') END AS rday,
    string_split(regexp_replace(coalesce(tok[9], ''), ':+$', ''), ':') AS tp
  FROM l0
),
l2 AS (
  SELECT *, len(tp) >= 2 AS has_clock,
    CASE WHEN regexp_full_match(tp[1], '[0-9]{1,9}') THEN CAST(tp[1] AS INTEGER) END AS hh,
    CASE WHEN regexp_full_match(tp[2], '[0-9]{1,9}') THEN CAST(tp[2] AS INTEGER) END AS mm
  FROM l1
),
parsed AS (
  SELECT line_no, value, received_at, tok[5] AS authority,
    CASE WHEN n >= 16 THEN array_to_string(tok[16:], ' ') END AS weather,
    CASE WHEN value IS NULL OR n < 16 THEN 'tokens'
         WHEN rday IS NULL THEN 'date'
         WHEN has_clock AND (hh IS NULL OR hh NOT BETWEEN 0 AND 23 OR mm IS NULL OR mm NOT BETWEEN 0 AND 59)
           THEN 'time' END AS reason,
    CAST(epoch(rday) AS BIGINT) + CASE WHEN has_clock THEN hh * 3600 + mm * 60 ELSE 0 END AS t
  FROM l2
),
reports AS (SELECT line_no, authority, t, weather FROM parsed WHERE reason IS NULL),
dedup AS (
  SELECT authority, t, min(line_no) AS line_no, arg_min(weather, line_no) AS weather,
         count(*) AS n_lines
  FROM reports GROUP BY authority, t
)
"""

MATCH_CTE = """
pv AS (
  SELECT s.authority, s.t, d.t AS pt, d.line_no AS pl, d.weather AS pw
  FROM slots s ASOF LEFT JOIN dedup d ON s.authority = d.authority AND s.t >= d.t
),
nx AS (
  SELECT s.authority, s.t, d.t AS nt, d.line_no AS nl, d.weather AS nw
  FROM slots s ASOF LEFT JOIN dedup d ON s.authority = d.authority AND s.t < d.t
),
br AS (SELECT pv.*, nx.nt, nx.nl, nx.nw FROM pv JOIN nx USING (authority, t)),
nearest_all AS (
  SELECT authority, t,
    CASE WHEN nt IS NOT NULL AND (pt IS NULL OR nt - t <= t - pt) THEN nt ELSE pt END AS rt,
    CASE WHEN nt IS NOT NULL AND (pt IS NULL OR nt - t <= t - pt) THEN nl ELSE pl END AS rl,
    CASE WHEN nt IS NOT NULL AND (pt IS NULL OR nt - t <= t - pt) THEN nw ELSE pw END AS rw
  FROM br
),
nearest AS (SELECT * FROM nearest_all WHERE rt IS NOT NULL AND abs(t - rt) < 172800)
"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT authority, t, {i + 1} AS vehicle_type_id, {m} AS count FROM valid"
    for i, m in enumerate(_MEASURES)
)

FACTS_CTE = f"""
longc AS ({_UNPIVOT}),
cand AS (SELECT DISTINCT authority, t, vehicle_type_id, count FROM longc),
facts AS (
  SELECT c.authority AS local_authority_ons_code,
    {_java_hash('n.rw')} AS weather_id,
    CAST(strftime(make_timestamp(c.t * 1000000), '%Y%m%d') AS INTEGER) AS date_id,
    CAST((c.t % 86400) // 3600 AS INTEGER) AS hour,
    CAST(c.vehicle_type_id AS INTEGER) AS vehicle_type_id,
    CAST(c.count AS INTEGER) AS count
  FROM cand c JOIN nearest n USING (authority, t)
)
"""

DIMS_CTE = """
auth AS (
  SELECT a.local_authority_ons_code, a.local_authority_name, a.region_ons_code, r.region_name
  FROM authority_list a JOIN region_list r
    ON a.region_ons_code = r.region_ons_code AND a.shard = r.shard
),
dates AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) g(d)
),
vtypes AS (
  SELECT * FROM (VALUES (1, 'pedal_cycles'), (2, 'two_wheeled_motor_vehicles'), (3, 'cars_and_taxis'),
    (4, 'buses_and_coaches'), (5, 'lgvs'), (6, 'all_hgvs'), (7, 'all_motor_vehicles')) v(type_id, type_name)
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


def _ts(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000000)"


ALL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, DIMS_CTE)

READ_COUNT_SHARDS_SQL = _with(COUNTS_CTE) + f"""
SELECT CAST(count_point_id AS BIGINT) AS count_point_id, authority, {_ts('t')} AS count_ts, shard,
  {', '.join(_MEASURES)}, reason IS NULL AS valid
FROM counts"""

QUARANTINE_COUNT_ROWS_SQL = _with(COUNTS_CTE) + """
SELECT count_point_id, shard, count_date, hour, reason FROM counts WHERE reason IS NOT NULL"""

PARSE_WEATHER_REPORTS_SQL = _with(LINES_CTE) + f"""
SELECT line_no, authority, {_ts('t')} AS report_ts, weather FROM reports"""

QUARANTINE_WEATHER_LINES_SQL = _with(LINES_CTE) + """
SELECT line_no, value, reason FROM parsed WHERE reason IS NOT NULL"""

DEDUPE_REPORTS_SQL = _with(LINES_CTE) + f"""
SELECT authority, {_ts('t')} AS report_ts, line_no, weather, n_lines FROM dedup"""

UNPIVOT_COUNTS_SQL = _with(COUNTS_CTE) + " UNION ALL ".join(
    f"SELECT CAST(count_point_id AS BIGINT) AS count_point_id, authority, {_ts('t')} AS count_ts, "
    f"{i + 1} AS vehicle_type_id, {m} AS count FROM valid"
    for i, m in enumerate(_MEASURES)
)

DEDUPE_FACT_VALUES_SQL = _with(COUNTS_CTE, f"longc AS ({_UNPIVOT})") + f"""
SELECT authority, {_ts('t')} AS count_ts, vehicle_type_id, count, count(*) AS n_rows
FROM longc GROUP BY ALL"""

COUNT_OBSERVATION_KEYS_SQL = _with(COUNTS_CTE) + f"""
SELECT DISTINCT CAST(count_point_id AS BIGINT) AS count_point_id, authority, {_ts('t')} AS count_ts,
  CAST(strftime(make_timestamp(t * 1000000), '%Y%m%d%H') AS BIGINT) * 100 AS date_hour_key,
  md5(CAST(count_point_id AS VARCHAR) || '|' || strftime(make_timestamp(t * 1000000), '%Y-%m-%d') || '|' || authority)
    AS observation_key
FROM valid"""

REPORT_NEIGHBOURS_SQL = _with(LINES_CTE) + f"""
SELECT authority, {_ts('t')} AS report_ts,
  {_ts('lag(t) OVER (PARTITION BY authority ORDER BY t)')} AS prev_ts,
  {_ts('lead(t) OVER (PARTITION BY authority ORDER BY t)')} AS next_ts
FROM dedup"""

REPORT_GAP_STATS_SQL = _with(LINES_CTE, """
g AS (SELECT authority, t, lead(t) OVER (PARTITION BY authority ORDER BY t) - t AS gap FROM dedup)
""") + f"""
SELECT authority, count(*) AS n_reports, {_ts('min(t)')} AS first_ts, {_ts('max(t)')} AS last_ts,
  max(gap) / 3600.0 AS max_gap_hours, count(*) FILTER (WHERE gap > 172800) AS n_gaps_over_48h
FROM g GROUP BY authority"""

AUTHORITY_WEATHER_MIX_SQL = _with(LINES_CTE, """
y AS (SELECT authority, CAST(year(make_timestamp(t * 1000000)) AS INTEGER) AS year, weather FROM dedup)
""") + """
SELECT authority, year, weather, count(*) AS n_reports,
  count(*) / sum(count(*)) OVER (PARTITION BY authority, year) AS share
FROM y GROUP BY authority, year, weather"""

MATCH_COUNTS_NEAREST_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE) + f"""
SELECT authority, {_ts('t')} AS count_ts, {_ts('rt')} AS report_ts, rl AS line_no, rw AS weather,
  t - rt AS gap_seconds
FROM nearest"""

UNMATCHED_COUNTS_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE) + f"""
SELECT a.authority, {_ts('a.t')} AS count_ts,
  CASE WHEN a.rt IS NULL THEN 'no_reports' ELSE 'too_far' END AS reason
FROM nearest_all a ANTI JOIN nearest n USING (authority, t)"""

WEATHER_COVERAGE_BY_AUTHORITY_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE) + """
SELECT s.authority, count(*) AS n_slots, count(n.t) AS n_matched, count(n.t) / count(*) AS coverage
FROM slots s LEFT JOIN nearest n USING (authority, t) GROUP BY s.authority"""

MATCH_COUNTS_CLOSEST_OR_UNKNOWN_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, """
cl AS (
  SELECT authority, t,
    CASE WHEN pt IS NOT NULL AND (nt IS NULL OR t - pt <= nt - t) THEN pt ELSE nt END AS rt,
    CASE WHEN pt IS NOT NULL AND (nt IS NULL OR t - pt <= nt - t) THEN pw ELSE nw END AS rw
  FROM br
)
""") + f"""
SELECT authority, {_ts('t')} AS count_ts,
  CASE WHEN abs(t - rt) <= 432000 THEN {_java_hash('rw')} ELSE -1 END AS weather_id,
  CASE WHEN abs(t - rt) <= 432000 THEN {_ts('rt')} END AS report_ts
FROM cl"""

_INTERIOR = """
tr AS (
  SELECT *, lag(t) OVER w AS pt, lead(t) OVER w AS nt
  FROM reports WINDOW w AS (PARTITION BY authority ORDER BY t, line_no)
),
usable AS (
  SELECT authority, t, line_no, weather,
    floor((pt * 1000 + t * 1000) / 2) AS lo, floor((t * 1000 + nt * 1000) / 2) AS hi
  FROM tr
  WHERE pt IS NOT NULL AND nt IS NOT NULL AND pt <> t AND nt <> t
)
"""

MATCH_COUNTS_INTERIOR_SQL = _with(COUNTS_CTE, LINES_CTE, _INTERIOR) + f"""
SELECT s.authority, {_ts('s.t')} AS count_ts, {_ts('u.t')} AS report_ts, u.line_no, u.weather
FROM slots s JOIN usable u
  ON s.authority = u.authority AND s.t * 1000 >= u.lo AND s.t * 1000 < u.hi
WHERE abs(s.t - u.t) < 172800"""

MATCH_COUNTS_INTERVAL_UNBOUNDED_SQL = _with(COUNTS_CTE, LINES_CTE, _INTERIOR) + f"""
SELECT s.authority, {_ts('s.t')} AS count_ts, {_ts('u.t')} AS report_ts, u.line_no, u.weather
FROM slots s JOIN usable u
  ON s.authority = u.authority AND s.t * 1000 >= u.lo AND s.t * 1000 < u.hi"""

MATCH_COUNTS_FILE_ORDER_UNBOUNDED_SQL = _with(COUNTS_CTE, LINES_CTE, """
fo AS (
  SELECT *, lag(authority) OVER w AS pa, lag(t) OVER w AS pt, lead(authority) OVER w AS na, lead(t) OVER w AS nt
  FROM reports WINDOW w AS (ORDER BY line_no)
),
fu AS (
  SELECT authority, t, line_no, weather,
    floor((pt * 1000 + t * 1000) / 2) AS lo, floor((t * 1000 + nt * 1000) / 2) AS hi
  FROM fo WHERE pa = authority AND na = authority AND pt <> t AND nt <> t
)
""") + f"""
SELECT s.authority, {_ts('s.t')} AS count_ts, u.line_no, {_ts('u.t')} AS report_ts, u.weather
FROM slots s JOIN fu u
  ON s.authority = u.authority AND s.t * 1000 >= u.lo AND s.t * 1000 < u.hi"""

MATCH_COUNTS_FILE_ORDER_SQL = MATCH_COUNTS_FILE_ORDER_UNBOUNDED_SQL + """
WHERE abs(s.t - u.t) < 172800"""

LOAD_WEATHERS_DIM_SQL = _with(LINES_CTE) + f"""
SELECT {_java_hash('weather')} AS id, weather
FROM (SELECT DISTINCT weather FROM parsed WHERE weather IS NOT NULL)
UNION ALL SELECT -1, 'Not defined'"""

LOAD_AUTHORITIES_DIM_SQL = _with(DIMS_CTE) + "SELECT * FROM auth"

LOAD_FACTS_SQL = ALL + "SELECT * FROM facts"

TRAFFIC_BY_DECADE_HOUR_SQL = ALL + """
SELECT CAST(floor(d.year / 10) * 10 AS BIGINT) AS decade, f.hour, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
GROUP BY ALL"""

TRAFFIC_BY_DECADE_INDEX_HOUR_SQL = ALL + """
SELECT CAST(floor(d.year / 10) AS BIGINT) AS decade_index, f.hour, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
GROUP BY ALL"""

VEHICLE_TYPE_TOTALS_SQL = ALL + """
SELECT v.type_name, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN vtypes v ON f.vehicle_type_id = v.type_id
GROUP BY ALL"""

_SHARE = """
SELECT w.weather, v.type_name,
  CASE WHEN tot <> 0 THEN s / tot END AS share
FROM (
  SELECT weather_id, vehicle_type_id, CAST(sum(count) AS DOUBLE) AS s,
    CAST(sum(sum(count)) OVER (PARTITION BY vehicle_type_id) AS DOUBLE) AS tot
  FROM facts f JOIN auth a USING (local_authority_ons_code) GROUP BY weather_id, vehicle_type_id
) x JOIN wdim w ON x.weather_id = w.id JOIN vtypes v ON x.vehicle_type_id = v.type_id"""

_WDIM = f"""
wdim AS (
  SELECT {_java_hash('weather')} AS id, weather
  FROM (SELECT DISTINCT weather FROM parsed WHERE weather IS NOT NULL)
  UNION ALL SELECT -1, 'Not defined'
)
"""

WEATHER_SHARE_BY_VEHICLE_TYPE_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, DIMS_CTE, _WDIM) + _SHARE

WEATHER_SHARE_BY_REGION_VEHICLE_TYPE_SQL = _with(
    COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, DIMS_CTE, _WDIM
) + """
SELECT x.region_name, w.weather, v.type_name, CASE WHEN tot <> 0 THEN s / tot END AS share
FROM (
  SELECT region_name, weather_id, vehicle_type_id, CAST(sum(count) AS DOUBLE) AS s,
    CAST(sum(sum(count)) OVER (PARTITION BY region_name, vehicle_type_id) AS DOUBLE) AS tot
  FROM facts f JOIN auth a USING (local_authority_ons_code) GROUP BY region_name, weather_id, vehicle_type_id
) x JOIN wdim w ON x.weather_id = w.id JOIN vtypes v ON x.vehicle_type_id = v.type_id"""

TRAFFIC_BY_REGION_YEAR_TYPE_SQL = ALL + """
SELECT a.region_name, d.year, v.type_name, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
  JOIN vtypes v ON f.vehicle_type_id = v.type_id
GROUP BY ALL"""

TRAFFIC_BY_REGION_YEAR_SELECTED_TYPES_SQL = ALL + """
SELECT a.region_name, d.year, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
WHERE f.vehicle_type_id BETWEEN 1 AND 6
GROUP BY ALL"""

FACTS_DIMENSION_ORPHANS_SQL = ALL + """
SELECT reason, count(*) AS n_facts, CAST(sum(count) AS BIGINT) AS total_count FROM (
  SELECT f.count,
    CASE WHEN a.c IS NULL AND d.id IS NULL THEN 'both' WHEN a.c IS NULL THEN 'authority'
         WHEN d.id IS NULL THEN 'date' END AS reason
  FROM facts f
  LEFT JOIN (SELECT DISTINCT local_authority_ons_code AS c FROM auth) a ON f.local_authority_ons_code = a.c
  LEFT JOIN dates d ON f.date_id = d.id
) WHERE reason IS NOT NULL GROUP BY reason"""

HOURLY_PROFILE_BY_WEATHER_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, _WDIM) + """
SELECT w.weather, f.hour, count(*) AS n_facts, avg(f.count) AS mean_count
FROM facts f JOIN wdim w ON f.weather_id = w.id WHERE f.vehicle_type_id = 7 GROUP BY ALL"""

WEEKDAY_HOUR_PROFILE_SQL = ALL + """
SELECT CAST(isodow(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS INTEGER) AS weekday, hour,
  count(*) AS n_facts, CAST(sum(count) AS BIGINT) AS total_count
FROM facts WHERE vehicle_type_id = 7 GROUP BY ALL"""

PEAK_HOUR_BY_AUTHORITY_SQL = ALL + """
SELECT local_authority_ons_code, arg_max(hour, total * 100 - hour) AS peak_hour, max(total) AS peak_total,
  CAST(sum(total) AS BIGINT) AS all_total
FROM (SELECT local_authority_ons_code, hour, CAST(sum(count) AS BIGINT) AS total FROM facts
      WHERE vehicle_type_id = 7 GROUP BY ALL)
GROUP BY local_authority_ons_code"""

TOP_AUTHORITIES_BY_TRAFFIC_SQL = ALL + """
SELECT region_name, year, CAST(rank AS INTEGER) AS rank, local_authority_ons_code, total_count FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name, year ORDER BY total_count DESC, local_authority_ons_code) AS rank
  FROM (SELECT a.region_name, d.year, f.local_authority_ons_code, CAST(sum(f.count) AS BIGINT) AS total_count
        FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
        WHERE f.vehicle_type_id = 7 GROUP BY ALL)
) WHERE rank <= 3"""

ORPHAN_AUTHORITIES_SQL = """
SELECT a.local_authority_ons_code, a.local_authority_name, a.region_ons_code, a.shard,
  CASE WHEN a.region_ons_code IS NULL THEN 'no_region'
       WHEN EXISTS (SELECT 1 FROM region_list r WHERE r.region_ons_code = a.region_ons_code) THEN 'other_shard'
       ELSE 'unknown_region' END AS reason
FROM authority_list a
WHERE NOT EXISTS (SELECT 1 FROM region_list r WHERE r.region_ons_code = a.region_ons_code AND r.shard = a.shard)"""

MOTOR_TOTAL_CONSISTENCY_SQL = _with(COUNTS_CTE) + f"""
SELECT CAST(count_point_id AS BIGINT) AS count_point_id, authority, {_ts('t')} AS count_ts, direction_of_travel,
  all_motor_vehicles, p AS parts_sum, all_motor_vehicles - p AS difference
FROM (SELECT *, CAST(two_wheeled_motor_vehicles AS BIGINT) + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs AS p
      FROM valid)
WHERE all_motor_vehicles <> p"""

DUPLICATE_COUNT_DELIVERIES_SQL = """
SELECT count_point_id, shard, count_date, hour, direction_of_travel, received_at, copies
FROM (SELECT *, count(*) AS copies FROM traffic_counts GROUP BY ALL HAVING count(*) >= 2)"""

LATE_COUNT_ROWS_SQL = _with(COUNTS_CTE) + f"""
SELECT CAST(count_point_id AS BIGINT) AS count_point_id, authority, {_ts('t')} AS count_ts, received_at,
  CAST(floor((epoch_us(received_at) - t * 1000000) / 86400000000) AS BIGINT) AS delay_days
FROM valid WHERE epoch_us(received_at) - t * 1000000 > 365 * 86400000000"""

DAILY_AUTHORITY_TOTALS_SQL = _with(COUNTS_CTE, "dv AS (SELECT DISTINCT * FROM valid)") + """
SELECT authority, CAST(make_timestamp(t * 1000000) AS DATE) AS count_day,
  CAST(sum(all_motor_vehicles) AS BIGINT) AS motor_total, CAST(sum(pedal_cycles) AS BIGINT) AS pedal_total,
  count(DISTINCT count_point_id) AS n_sites, count(*) AS n_rows
FROM dv GROUP BY ALL"""

COUNT_SHARD_MISMATCHES_SQL = _with(COUNTS_CTE) + """
SELECT v.authority, v.shard,
  CASE WHEN l.shards IS NULL THEN 'unlisted' ELSE 'other_shard' END AS reason,
  count(*) AS n_rows, coalesce(l.shards, []::VARCHAR[]) AS listed_shards
FROM valid v
LEFT JOIN (SELECT local_authority_ons_code AS authority, list_sort(list(DISTINCT shard)) AS shards
           FROM authority_list GROUP BY 1) l USING (authority)
WHERE NOT EXISTS (SELECT 1 FROM authority_list a WHERE a.local_authority_ons_code = v.authority AND a.shard = v.shard)
GROUP BY v.authority, v.shard, l.shards"""


def _match_cte(slots: str, dedup: str, p: str) -> str:
    """The nearest-match CTEs over other slot and report relations, with
    every CTE name prefixed by ``p``."""
    return (
        MATCH_CTE.replace("FROM slots s", f"FROM {slots} s")
        .replace("JOIN dedup d", f"JOIN {dedup} d")
        .replace("pv AS", f"{p}pv AS").replace("nx AS", f"{p}nx AS").replace("br AS", f"{p}br AS")
        .replace("FROM pv JOIN nx", f"FROM {p}pv JOIN {p}nx")
        .replace("pv.*, nx.nt, nx.nl, nx.nw", f"{p}pv.*, {p}nx.nt, {p}nx.nl, {p}nx.nw")
        .replace("FROM br\n", f"FROM {p}br\n")
        .replace("nearest_all AS", f"{p}nearest_all AS").replace("nearest AS", f"{p}nearest AS")
        .replace("FROM nearest_all", f"FROM {p}nearest_all")
    )


WEATHER_VALIDITY_INTERVALS_SQL = _with(LINES_CTE) + f"""
SELECT authority, {_ts('t')} AS report_ts, {_java_hash('weather')} AS weather_id,
  make_timestamp(CAST(floor((lag(t) OVER w * 1000 + t * 1000) / 2) AS BIGINT) * 1000) AS valid_from,
  make_timestamp(CAST(floor((t * 1000 + lead(t) OVER w * 1000) / 2) AS BIGINT) * 1000) AS valid_to
FROM dedup WINDOW w AS (PARTITION BY authority ORDER BY t)"""

WEATHER_EPISODES_SQL = _with(LINES_CTE, """
e0 AS (SELECT *, lag(weather) OVER (PARTITION BY authority ORDER BY t) AS pw FROM dedup),
e1 AS (SELECT *, sum(CASE WHEN pw IS NULL OR pw <> weather THEN 1 ELSE 0 END)
         OVER (PARTITION BY authority ORDER BY t ROWS UNBOUNDED PRECEDING) AS ep FROM e0)
""") + f"""
SELECT authority, {_ts('min(t)')} AS episode_start, {_ts('max(t)')} AS episode_end,
  any_value(weather) AS weather, count(*) AS n_reports
FROM e1 GROUP BY authority, ep"""

WEATHER_LABEL_VARIANTS_SQL = _with(LINES_CTE, """
lv AS (
  SELECT weather, trim(regexp_replace(lower(weather), '\\s+', ' ', 'g')) AS folded, count(*) AS n_lines
  FROM parsed WHERE weather IS NOT NULL GROUP BY weather
)
""") + """
SELECT * FROM (SELECT weather, folded, n_lines, count(*) OVER (PARTITION BY folded) AS n_variants FROM lv)
WHERE n_variants >= 2"""

DECADE_HOUR_PIVOT_SQL = ALL + """
, a1 AS (
  SELECT CAST(floor(d.year / 10) * 10 AS BIGINT) AS decade, f.hour, CAST(sum(f.count) AS BIGINT) AS total_count
  FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id GROUP BY ALL
)
SELECT decade, """ + ", ".join(
    f"max(total_count) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(7, 19)
) + " FROM a1 GROUP BY decade"

WEATHER_TYPE_SHARE_PIVOT_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, DIMS_CTE, _WDIM) + (
    "SELECT weather, "
    + ", ".join(f"max(share) FILTER (WHERE type_name = '{m}') AS {m}" for m in _MEASURES)
    + f" FROM ({_SHARE}) GROUP BY weather"
)

REGION_YEAR_TYPE_PIVOT_SQL = ALL + (
    "SELECT a.region_name, d.year, "
    + ", ".join(
        f"CAST(sum(f.count) FILTER (WHERE f.vehicle_type_id = {i + 1}) AS BIGINT) AS {m}"
        for i, m in enumerate(_MEASURES)
    )
    + " FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id"
    + " GROUP BY a.region_name, d.year"
)

FACTS_PREVIEW_SQL = ALL + """
SELECT * FROM facts ORDER BY local_authority_ons_code COLLATE "C", weather_id, date_id, hour, vehicle_type_id, count
LIMIT 15"""

LOAD_FACTS_UNBOUNDED_APPEND_SQL = ALL.replace(
    "nearest AS (SELECT * FROM nearest_all WHERE rt IS NOT NULL AND abs(t - rt) < 172800)",
    "nearest AS (SELECT * FROM nearest_all WHERE rt IS NOT NULL)",
) + "SELECT * FROM facts"

LOAD_DATES_DIM_SQL = _with(DIMS_CTE) + "SELECT * FROM dates"

LOAD_VEHICLE_TYPES_DIM_SQL = _with(DIMS_CTE) + "SELECT CAST(type_id AS INTEGER) AS type_id, type_name FROM vtypes"

TRUE_TOTALS_BY_REGION_YEAR_TYPE_SQL = _with(
    COUNTS_CTE.replace("FROM traffic_counts", "FROM (SELECT DISTINCT * FROM traffic_counts)"),
    LINES_CTE, MATCH_CTE, DIMS_CTE,
    f"longc AS ({_UNPIVOT})",
) + """
SELECT a.region_name, d.year, v.type_name, CAST(sum(l.count) AS BIGINT) AS total_count
FROM longc l SEMI JOIN nearest n USING (authority, t)
JOIN auth a ON l.authority = a.local_authority_ons_code
JOIN dates d ON d.id = CAST(strftime(make_timestamp(l.t * 1000000), '%Y%m%d') AS INTEGER)
JOIN vtypes v ON l.vehicle_type_id = v.type_id
GROUP BY ALL"""

TRAFFIC_ROLLUP_REGION_AUTHORITY_SQL = ALL + """
SELECT CAST(CASE grouping(region_name, local_authority_ons_code) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  region_name, local_authority_ons_code, CAST(sum(count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code)
GROUP BY ROLLUP (region_name, local_authority_ons_code)"""

YEAR_OVER_YEAR_REGION_CHANGE_SQL = ALL + """
, y AS (
  SELECT a.region_name, d.year, CAST(sum(f.count) AS BIGINT) AS total_count
  FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
  WHERE f.vehicle_type_id BETWEEN 1 AND 6 GROUP BY ALL
)
SELECT c.region_name, c.year, c.total_count, p.total_count AS prev_total,
  CASE WHEN p.total_count <> 0 THEN (c.total_count - p.total_count) / p.total_count END AS change
FROM y c LEFT JOIN y p ON c.region_name = p.region_name AND p.year = c.year - 1"""

WEATHER_SHARE_CLOSEST_BY_VEHICLE_TYPE_SQL = _with(
    COUNTS_CTE, LINES_CTE, MATCH_CTE, DIMS_CTE, _WDIM, f"longc AS ({_UNPIVOT})", """
cand AS (SELECT DISTINCT authority, t, vehicle_type_id, count FROM longc),
cl AS (
  SELECT authority, t,
    CASE WHEN pt IS NOT NULL AND (nt IS NULL OR t - pt <= nt - t) THEN pt ELSE nt END AS rt,
    CASE WHEN pt IS NOT NULL AND (nt IS NULL OR t - pt <= nt - t) THEN pw ELSE nw END AS rw
  FROM br
)""", f"""
facts AS (
  SELECT c.authority AS local_authority_ons_code,
    CASE WHEN abs(c.t - cl.rt) <= 432000 THEN {_java_hash('cl.rw')} ELSE -1 END AS weather_id,
    c.vehicle_type_id, c.count
  FROM cand c JOIN cl USING (authority, t)
)""") + _SHARE

_CUT = "TIMESTAMPTZ '2012-01-01 00:00:00+00'"

LATE_REPORT_RESTATEMENT_SQL = _with(
    COUNTS_CTE, LINES_CTE, MATCH_CTE,
    f"eslots AS (SELECT DISTINCT authority, t FROM valid WHERE received_at <= {_CUT})",
    f"""edup AS (
  SELECT authority, t, min(line_no) AS line_no, arg_min(weather, line_no) AS weather
  FROM parsed WHERE reason IS NULL AND received_at <= {_CUT} GROUP BY authority, t
)""",
    _match_cte("eslots", "edup", "e_"),
    _match_cte("eslots", "dedup", "f_"),
) + f"""
SELECT s.authority, {_ts('s.t')} AS count_ts,
  {_java_hash('e.rw')} AS early_weather_id, {_java_hash('f.rw')} AS final_weather_id
FROM eslots s LEFT JOIN e_nearest e USING (authority, t) LEFT JOIN f_nearest f USING (authority, t)
WHERE {_java_hash('e.rw')} IS DISTINCT FROM {_java_hash('f.rw')}"""

VALIDATE_RAW_INPUTS_SQL = _with(COUNTS_CTE, LINES_CTE) + f"""
SELECT 'traffic_counts' AS source, reason, count(*) AS n_rows FROM counts WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'weather_log', reason, count(*) FROM parsed WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'authority_list', reason, count(*) FROM ({ORPHAN_AUTHORITIES_SQL}) GROUP BY reason"""

LOAD_WAREHOUSE_SQL = _with(COUNTS_CTE, LINES_CTE, MATCH_CTE, FACTS_CTE, DIMS_CTE, _WDIM) + """
SELECT 'weathers' AS table_name, count(*) AS row_count FROM wdim
UNION ALL SELECT 'facts', count(*) FROM facts
UNION ALL SELECT 'dates', count(*) FROM dates
UNION ALL SELECT 'vehicle_types', count(*) FROM vtypes
UNION ALL SELECT 'authorities', count(*) FROM auth"""

_DISTINCT_COUNTS = COUNTS_CTE.replace("FROM traffic_counts", "FROM (SELECT DISTINCT * FROM traffic_counts)")

WEATHER_EFFECT_ON_TRAFFIC_SQL = _with(_DISTINCT_COUNTS, LINES_CTE, MATCH_CTE, """
seen AS MATERIALIZED (
  SELECT row_number() OVER () AS id, count_point_id, direction_of_travel, hour, all_motor_vehicles AS traffic,
    trim(regexp_replace(lower(rw), '\\s+', ' ', 'g')) AS weather
  FROM valid JOIN nearest USING (authority, t)
),
peers AS (
  SELECT a.id, a.weather, a.traffic, avg(b.traffic) AS usual
  FROM seen a JOIN seen b ON a.count_point_id = b.count_point_id AND a.hour = b.hour AND a.weather <> b.weather
    AND a.direction_of_travel IS NOT DISTINCT FROM b.direction_of_travel
  GROUP BY ALL
)
""") + """
SELECT weather, count(*) AS n_rows, CAST(sum(traffic) AS BIGINT) AS actual, sum(usual) AS expected,
  sum(traffic) / nullif(sum(usual), 0) AS effect
FROM peers GROUP BY weather"""

LIKE_FOR_LIKE_TRAFFIC_INDEX_SQL = _with(_DISTINCT_COUNTS, """
flows AS (
  SELECT count_point_id, direction_of_travel, hour, CAST(year(cday) AS INTEGER) AS year, avg(all_motor_vehicles) AS flow,
    coalesce(nullif(upper(regexp_extract(road_name, '^ *([MABmab])[0-9]', 1)), ''), 'U') AS road_class
  FROM valid GROUP BY ALL
),
yearly AS (
  SELECT a.road_class, a.year, count(*) AS n_points, sum(b.flow) AS prev_flow, sum(a.flow) AS flow
  FROM flows a JOIN flows b ON a.count_point_id = b.count_point_id AND a.hour = b.hour AND a.road_class = b.road_class
    AND a.direction_of_travel IS NOT DISTINCT FROM b.direction_of_travel AND a.year = b.year + 1
  GROUP BY ALL
),
runs AS (SELECT *, year - row_number() OVER (PARTITION BY road_class ORDER BY year) AS run FROM yearly)
""") + """
SELECT road_class, year, n_points, prev_flow, flow,
  CASE WHEN min(prev_flow) OVER so_far > 0 THEN 100 * product(flow / nullif(prev_flow, 0)) OVER so_far END AS traffic_index
FROM runs WINDOW so_far AS (PARTITION BY road_class, run ORDER BY year)"""

OLDER_LOAD_RECONCILIATION_SQL = ALL + """
, ordered AS (
  SELECT line_no, authority, t, weather,
    lag(authority) OVER l AS pa, lag(t) OVER l AS pt, lead(authority) OVER l AS na, lead(t) OVER l AS nt
  FROM reports WINDOW l AS (ORDER BY line_no)
),
intervals AS (
  SELECT authority, weather, floor((pt + t) * 500) AS from_ms, floor((t + nt) * 500) AS to_ms
  FROM ordered WHERE pa = authority AND na = authority AND pt <> t AND nt <> t
),
hits AS (
  SELECT s.authority, s.t, count(*) AS k, count(*) FILTER (WHERE i.weather = n.rw) AS same
  FROM slots s JOIN intervals i ON s.authority = i.authority AND i.from_ms <= s.t * 1000 AND s.t * 1000 < i.to_ms
  LEFT JOIN nearest n ON n.authority = s.authority AND n.t = s.t
  GROUP BY ALL
),
c AS (
  SELECT cand.authority, cand.count, n.rt IS NOT NULL AS current, coalesce(k, 0) AS k, coalesce(same, 0) AS same
  FROM cand LEFT JOIN nearest n USING (authority, t) LEFT JOIN hits h USING (authority, t)
)
SELECT authority AS local_authority_ons_code, count(*) AS candidates,
  count(*) FILTER (WHERE current) AS current_facts,
  CAST(coalesce(sum(count) FILTER (WHERE current), 0) AS BIGINT) AS current_total,
  CAST(sum(k) AS BIGINT) AS older_facts, CAST(sum(k * count) AS BIGINT) AS older_total,
  count(*) FILTER (WHERE current AND k = 0) AS lost, count(*) FILTER (WHERE k > 1) AS repeated,
  count(*) FILTER (WHERE current AND k > 0 AND same = 0) AS weather_changed
FROM c GROUP BY authority"""

# Input of the search for level shifts: the log of each site's hourly motor traffic on each counted day.
SITE_DAY_LEVELS_SQL = f"""
WITH {COUNTS_CTE}, once AS (SELECT DISTINCT * FROM valid)
SELECT count_point_id, CAST(cday AS DATE) AS day, ln(1 + greatest(sum(all_motor_vehicles) / count(DISTINCT hour), 0)) AS level
FROM once GROUP BY ALL"""

# Totals of the facts with their weather, as one yearly edition states them.
TOTALS_BY_WEATHER_SQL = ALL + f"""
SELECT a.region_name, CAST(d.year AS INTEGER) AS year, v.name AS type_name, w.weather, CAST(sum(f.count) AS BIGINT) AS total_count
FROM facts f JOIN auth a USING (local_authority_ons_code) JOIN dates d ON f.date_id = d.id
JOIN (SELECT DISTINCT {_java_hash('weather')} AS weather_id, weather FROM parsed WHERE weather IS NOT NULL) w USING (weather_id)
JOIN (SELECT unnest(range(1, 8)) AS vehicle_type_id, unnest({_MEASURES}) AS name) v USING (vehicle_type_id)
GROUP BY ALL"""
