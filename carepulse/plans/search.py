"""Location searches over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import access, attribution, search, site_plan
from carepulse.sources import tables

# Shared SQL fragments (DuckDB dialect) that restate the request rules:
# one row per request id, language defaulting to 'ko', and the strict ISO
# local time with the receive time as fallback.
_PROBES_SQL = r"""
probes AS (
  SELECT request_id, received_at, route, origin, lat, lng, department,
         CASE WHEN language IS NULL OR language = '' THEN 'ko' ELSE language END AS language,
         COALESCE(CASE WHEN regexp_full_match(at_raw,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
             THEN try_cast(at_raw AS TIMESTAMP) END, received_at) AS req_at,
         radius_km, hpid
  FROM (SELECT DISTINCT * FROM search_requests)
),
valid AS (
  SELECT * FROM probes
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)"""

_DIST_SQL = """(2 * 6371.0 * asin(sqrt(
    sin(radians(f.lat - p.lat) / 2) * sin(radians(f.lat - p.lat) / 2)
    + cos(radians(p.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - p.lng) / 2) * sin(radians(f.lon - p.lng) / 2))))"""

def open_sql(hours: str = "hours", at: str = "at") -> str:
    """DuckDB expression for the opening-hours flag (used by reference SQL)."""
    slot = f"list_extract({hours}, isodow({at}))"
    op, cl = f"struct_extract({slot}, 'open')", f"struct_extract({slot}, 'close')"

    def secs(x):
        return f"((CAST(substr({x}, 1, 2) AS INT) % 24) * 3600 + CAST(substr({x}, 3, 2) AS INT) * 60)"

    o, c = secs(op), secs(cl)
    t = f"(hour({at}) * 3600 + minute({at}) * 60 + second({at}))"
    return f"""(CASE
    WHEN {hours} IS NULL OR {slot} IS NULL OR {op} IS NULL OR {cl} IS NULL
         OR {op} = '' OR {cl} = '' THEN false
    WHEN NOT regexp_full_match({op}, '[0-9]{{4}}') OR NOT regexp_full_match({cl}, '[0-9]{{4}}') THEN false
    WHEN CAST(substr({op}, 1, 2) AS INT) > 24 OR CAST(substr({op}, 3, 2) AS INT) > 59
         OR CAST(substr({cl}, 1, 2) AS INT) > 24 OR CAST(substr({cl}, 3, 2) AS INT) > 59 THEN false
    WHEN {o} = {c} THEN true
    WHEN {c} > {o} THEN {t} >= {o} AND {t} < {c}
    ELSE {t} >= {o} OR {t} < {c} END)"""


CLINIC_SEARCH_SQL = f"""
WITH {_PROBES_SQL},
pairs AS (
  SELECT p.request_id, f.hpid, p.language, p.req_at, f.name AS ko_name, f.name_en, f.addr, f.addr_en,
         f.tel, f.lat, f.lon, f.hours, {_DIST_SQL} AS distance_km
  FROM valid p JOIN facilities f
    ON p.route = 'clinic' AND p.department IS NOT NULL
   AND list_contains(f.departments, p.department)
   AND f.lat IS NOT NULL AND f.lon IS NOT NULL
)
SELECT request_id, hpid,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), hpid) AS INT) AS rank,
       CASE WHEN language = 'en' THEN coalesce(name_en, ko_name) ELSE ko_name END AS name,
       CASE WHEN language = 'en' THEN coalesce(addr_en, addr) ELSE addr END AS address,
       language, tel, lat, lon, distance_km,
       {open_sql("hours", "req_at")} AS is_open,
       hours
FROM pairs WHERE distance_km <= 3
"""


def clinic_search(spark: SparkSession, base: str) -> DataFrame:
    """Clinics with the requested department within 3 km of each clinic request."""
    return search.clinic_search(tables.search_requests(spark, base), tables.facilities(spark, base))


CLINIC_DEMAND_GAPS_SQL = f"""
WITH {_PROBES_SQL},
found AS (SELECT request_id, bool_or(is_open) AS any_open FROM ({CLINIC_SEARCH_SQL}) GROUP BY request_id)
SELECT department, CAST(isodow(req_at) AS INTEGER) AS weekday, CAST(hour(req_at) AS INTEGER) AS hour,
       count(*) AS n_requests, count(*) FILTER (WHERE any_open IS NULL) AS n_none_near,
       count(*) FILTER (WHERE NOT any_open) AS n_all_closed
FROM valid LEFT JOIN found USING (request_id)
WHERE route = 'clinic' AND department IS NOT NULL GROUP BY ALL
"""


def clinic_demand_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Where and when clinic searches find no clinic or only closed ones."""
    return search.clinic_demand_gaps(tables.search_requests(spark, base), tables.facilities(spark, base))


def _valid_sql(route: str) -> str:
    return f"(SELECT * FROM valid WHERE route = '{route}')"


RADIUS_JOIN_SQL = f"""
WITH {_PROBES_SQL}
SELECT * FROM (
  SELECT p.request_id, f.hpid, {_DIST_SQL} AS distance_km
  FROM valid p JOIN facilities f ON f.lat IS NOT NULL AND f.lon IS NOT NULL
) WHERE distance_km <= 3
"""

RANK_BY_DISTANCE_SQL = f"""
SELECT request_id, hpid, distance_km,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), hpid) AS INT) AS rank
FROM ({RADIUS_JOIN_SQL})
"""

EMERGENCY_ROOM_SEARCH_SQL = f"""
WITH {_PROBES_SQL},
pairs AS (
  SELECT p.request_id, f.hpid, p.language, f.name AS ko_name, f.name_en, f.addr, f.addr_en,
         f.lat, f.lon, {_DIST_SQL} AS distance_km
  FROM {_valid_sql('emergency')} p JOIN facilities f
    ON f.er_flag = '1' AND f.lat IS NOT NULL AND f.lon IS NOT NULL
)
SELECT request_id, hpid,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), hpid) AS INT) AS rank,
       CASE WHEN language = 'en' THEN coalesce(name_en, ko_name) ELSE ko_name END AS name,
       CASE WHEN language = 'en' THEN coalesce(addr_en, addr) ELSE addr END AS address,
       language, lat, lon, distance_km
FROM pairs WHERE distance_km <= 10
"""


def _bed_candidates_sql(route: str) -> str:
    return f"""
WITH {_PROBES_SQL},
pairs AS (
  SELECT p.request_id, f.hpid, b.name, b.er_tel, b.updated_at, b.beds, p.radius_km,
         {_DIST_SQL} AS distance_km
  FROM {_valid_sql(route)} p
  JOIN facilities f ON f.er_flag = '1' AND f.lat IS NOT NULL AND f.lon IS NOT NULL
  JOIN bed_status b ON b.hpid = f.hpid
  WHERE p.radius_km IS NOT NULL
)
SELECT request_id, hpid,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), hpid) AS INT) AS rank,
       name, er_tel, updated_at, beds, distance_km
FROM pairs WHERE distance_km <= radius_km
"""


EMERGENCY_BED_SEARCH_SQL = _bed_candidates_sql("beds")

EMERGENCY_RECOMMENDATION_SQL = f"""
WITH c AS ({_bed_candidates_sql('recommend')}),
s AS (
  SELECT request_id, hpid, distance_km,
         CAST(greatest(coalesce(beds.hvec, 0), 0) AS INT) AS free_beds
  FROM c
),
s2 AS (SELECT *, free_beds / (1.0 + distance_km) AS score FROM s),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY score DESC, round(distance_km, 6), hpid) AS rn
    FROM s2) WHERE rn = 1
),
lang AS (
  SELECT DISTINCT request_id,
         CASE WHEN language IS NULL OR language = '' THEN 'ko' ELSE language END AS language
  FROM search_requests
)
SELECT b.request_id, b.hpid, b.distance_km, b.free_beds, b.score, l.language,
       CASE WHEN l.language = 'en'
            THEN 'Best balance of free beds and distance: ' || b.free_beds || ' general ER beds free, '
                 || CAST(round(b.distance_km * 1000) AS BIGINT) || ' m away.'
            ELSE '여유 병상과 거리를 함께 고려한 추천: 응급실 일반 병상 ' || b.free_beds || '개 여유, 거리 '
                 || CAST(round(b.distance_km * 1000) AS BIGINT) || 'm.' END AS reason
FROM best b JOIN lang l USING (request_id)
"""

SEARCH_COUNTS_SQL = f"""
WITH ids AS (SELECT DISTINCT request_id FROM search_requests WHERE route = 'clinic'),
hits AS (SELECT request_id, count(*) AS hits FROM ({CLINIC_SEARCH_SQL}) GROUP BY request_id)
SELECT request_id, CAST(coalesce(hits, 0) AS BIGINT) AS hits FROM ids LEFT JOIN hits USING (request_id)
"""

FACILITY_DETAIL_SQL = f"""
WITH {_PROBES_SQL}
SELECT p.request_id, f.hpid, f.name, f.name_en, f.addr, f.addr_en, f.div_name, f.er_flag, f.tel,
       f.er_tel, f.note, f.hours, f.lat, f.lon, f.rnum, f.departments,
       {open_sql('f.hours', 'p.req_at')} AS is_open
FROM probes p JOIN facilities f ON p.route = 'detail' AND p.hpid = f.hpid
"""

PAIR_DISTANCES_SQL = f"""
WITH p AS (SELECT DISTINCT request_id, hpid, lat, lng FROM search_requests
           WHERE route = 'detail' AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT p.request_id, f.hpid, {_DIST_SQL} AS distance_km
FROM p JOIN facilities f ON p.hpid = f.hpid AND f.lat IS NOT NULL AND f.lon IS NOT NULL
"""

NEAREST_FACILITIES_SQL = f"""
WITH {_PROBES_SQL},
pairs AS (
  SELECT p.request_id, f.hpid, f.name, f.er_tel, {_DIST_SQL} AS distance_km
  FROM valid p JOIN facilities f ON f.lat IS NOT NULL AND f.lon IS NOT NULL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 6), hpid) AS INT) AS rank
  FROM pairs WHERE distance_km <= 5
)
SELECT request_id, hpid, rank, name, er_tel, distance_km FROM r WHERE rank <= 10
"""

ER_COVERAGE_GAPS_SQL = f"""
WITH {_PROBES_SQL},
p AS (SELECT * FROM valid WHERE route = 'emergency'),
pairs AS (
  SELECT p.request_id, f.hpid, {_DIST_SQL} AS distance_km
  FROM p JOIN facilities f ON f.er_flag = '1' AND f.lat IS NOT NULL AND f.lon IS NOT NULL
),
covered AS (SELECT DISTINCT request_id FROM pairs WHERE distance_km <= 10),
nearest AS (
  SELECT request_id, arg_min(hpid, (distance_km, hpid)) AS nearest_hpid, min(distance_km) AS nearest_km
  FROM pairs GROUP BY request_id
)
SELECT p.request_id, p.origin, p.lat, p.lng, n.nearest_hpid, n.nearest_km
FROM p LEFT JOIN nearest n USING (request_id)
WHERE p.request_id NOT IN (SELECT request_id FROM covered)
"""


def radius_join(spark: SparkSession, base: str) -> DataFrame:
    """Every request/facility pair within 3 km (any route)."""
    return search.request_pairs(tables.search_requests(spark, base), tables.facilities(spark, base))


def rank_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """The 3 km pairs ranked per request, nearest first."""
    return search.ranked_request_pairs(tables.search_requests(spark, base),
                                       tables.facilities(spark, base))


def emergency_room_search(spark: SparkSession, base: str) -> DataFrame:
    """ERs within 10 km of each emergency request."""
    return search.emergency_room_search(tables.search_requests(spark, base),
                                        tables.facilities(spark, base))


def emergency_bed_search(spark: SparkSession, base: str) -> DataFrame:
    """ERs with bed status within each bed request's radius."""
    return search.emergency_bed_search(tables.search_requests(spark, base),
                                       tables.facilities(spark, base), tables.bed_status(spark, base))


def emergency_recommendation(spark: SparkSession, base: str) -> DataFrame:
    """One ER per recommendation request, free beds weighed against distance."""
    return search.emergency_recommendation(tables.search_requests(spark, base),
                                           tables.facilities(spark, base),
                                           tables.bed_status(spark, base))


def search_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clinic-search hits per clinic request, zero included."""
    return search.clinic_search_counts(tables.search_requests(spark, base), tables.facilities(spark, base))


def facility_detail(spark: SparkSession, base: str) -> DataFrame:
    """Directory record per detail request, open at the request time."""
    return search.facility_detail(tables.search_requests(spark, base), tables.facilities(spark, base))


def pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance from each detail request's point to the facility it asks about."""
    return search.pair_distances(tables.search_requests(spark, base), tables.facilities(spark, base))


def nearest_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest facilities within 5 km of every request point."""
    return search.nearest_facilities(tables.search_requests(spark, base),
                                     tables.facilities(spark, base))


def er_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Emergency requests with no ER in 10 km, and the nearest ER anywhere."""
    return search.er_coverage_gaps(tables.search_requests(spark, base),
                                   tables.facilities(spark, base))


def normalize_probes(spark: SparkSession, base: str) -> DataFrame:
    """Requests with language and local-time defaults filled in."""
    from carepulse.operators.probes import normalize_probes as _normalize
    return _normalize(tables.search_requests(spark, base))


NORMALIZE_PROBES_SQL = f"""
WITH {_PROBES_SQL}
SELECT request_id, received_at, route, origin, lat, lng, department, language, req_at AS at,
       radius_km, hpid FROM probes
"""


SEARCH_ATTRIBUTION_SQL = f"""
WITH q AS (SELECT DISTINCT request_id, received_at, route, origin, hpid FROM search_requests),
shown AS (SELECT request_id, hpid, rank FROM ({CLINIC_SEARCH_SQL}) UNION ALL SELECT request_id, hpid, rank FROM ({EMERGENCY_ROOM_SEARCH_SQL})
          UNION ALL SELECT request_id, hpid, rank FROM ({EMERGENCY_BED_SEARCH_SQL})),
s AS (SELECT q.request_id AS search_id, q.received_at, q.route, q.origin, shown.hpid, shown.rank FROM q JOIN shown USING (request_id)),
m AS (SELECT d.request_id, arg_max({{'search_id': s.search_id, 'route': s.route, 'rank': s.rank}}, (s.received_at, s.search_id)) AS s
      FROM q d JOIN s ON s.origin = d.origin AND s.hpid = d.hpid AND s.received_at BETWEEN d.received_at - INTERVAL 30 MINUTE AND d.received_at
      WHERE d.route = 'detail' GROUP BY d.request_id)
SELECT q.request_id, q.hpid, m.s.search_id AS search_id, m.s.route AS search_route, m.s.rank AS rank
FROM q LEFT JOIN m USING (request_id) WHERE q.route = 'detail'
"""


def search_attribution(spark: SparkSession, base: str) -> DataFrame:
    """For each facility lookup, the search that led to it."""
    return attribution.search_attribution(tables.search_requests(spark, base), tables.facilities(spark, base), tables.bed_status(spark, base))


def emergency_placement(spark: SparkSession, base: str) -> DataFrame:
    """A bed for each recommendation request in turn, no bed promised twice."""
    return access.emergency_placement(tables.search_requests(spark, base), tables.facilities(spark, base), tables.bed_status(spark, base))


def clinic_site_plan(spark: SparkSession, base: str) -> DataFrame:
    """Sites for new clinics, by the searches that now find none."""
    return site_plan.clinic_site_plan(tables.search_requests(spark, base), tables.facilities(spark, base))
