"""Table-at-a-time location searches.

A request log is answered in one job: requests are normalized and meet the
directory in grid cells, where their results are found and ranked.  Results are
far more than requests and grow with both tables, so they are never shuffled:
whatever a job returns of a place goes into the cells with it.  Jobs that keep
one result per point search distinct points and join back to the requests, a
plain equi-join that adaptive execution can split when one point is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.geo import haversine_km, micro_km, valid_point
from carepulse.functions.hours import is_open, is_open_by_seconds, slot_seconds
from carepulse.operators.probes import normalize_probes, routed_probes
from carepulse.operators.spatial import CELL_SIZES_KM, canonical_lat_lon, cell_center, covering_cells, gather_near, in_all_sizes, own_cell, pairs_near, radius_join, whole_cell_km
from carepulse.session import materialize

CLINIC_RADIUS_KM = 3.0
ER_RADIUS_KM = 10.0

CLINIC_PROBE_COLUMNS = ["request_id", "lat", "lng", "department", "language", "at"]
RECOMMEND_PROBE_COLUMNS = ["request_id", "lat", "lng", "radius_km", "language"]


def localized(language, ko, en):
    """English text for language exactly 'en' (falling back to Korean)."""
    lang = F.col(language) if isinstance(language, str) else language
    return F.when(lang == "en", F.coalesce(en, ko)).otherwise(ko)


def rank_by_distance(pairs: DataFrame, group_keys, place_key: str = "hpid") -> DataFrame:
    """1-based rank within each group by distance (6 places), then place id."""
    w = Window.partitionBy(*group_keys).orderBy(micro_km("distance_km"), F.col(place_key))
    return pairs.withColumn("rank", F.row_number().over(w))


def emergency_rooms(facilities: DataFrame) -> DataFrame:
    """Facilities whose ER flag is exactly '1'."""
    return facilities.filter(F.col("er_flag") == "1")


def department_places(facilities: DataFrame) -> DataFrame:
    """One row per facility and distinct department code it lists."""
    return (facilities.filter(F.size("departments") > 0)
            .withColumn("code", F.explode(F.array_distinct("departments")))
            .filter(F.col("code").isNotNull()))


# A search point asked for by more requests than this is "hot": its requests
# are spread over HOT_BUCKETS tasks for the join back.  Only the MOST_HOT
# busiest points are split, which bounds what is broadcast; any other point has
# less than 1 / MOST_HOT of all requests.
HOT_POINT_REQUESTS = 200_000
HOT_BUCKETS = 32
MOST_HOT = 10_000


def search_points(probes: DataFrame, point_keys) -> DataFrame:
    """Distinct search points with their request counts (partial aggregation)."""
    return probes.groupBy(*point_keys).agg(F.count(F.lit(1)).alias("_requests"))


def join_back(probes: DataFrame, ranked: DataFrame, points: DataFrame, point_keys,
              threshold: int | None = None, buckets: int | None = None,
              salt_cols=("request_id",)) -> DataFrame:
    """Join per-point results back to the requests, splitting hot points.

    ``ranked`` may keep the column ``_requests`` of the ``points`` that it was
    found for, so that both read one aggregate.  Requests of a hot point are
    salted by ``salt_cols`` into ``buckets`` and the point's (few) result rows
    are replicated into every bucket, so no task receives all requests of one
    point.  Other points use bucket 0.
    """
    threshold = HOT_POINT_REQUESTS if threshold is None else threshold
    buckets = buckets or HOT_BUCKETS
    hot = (points.filter(F.col("_requests") > threshold).orderBy(F.desc("_requests"), *point_keys).limit(MOST_HOT)
           .select(*point_keys, F.lit(True).alias("_hot")))
    hot, zero = F.broadcast(hot), F.lit(0).cast("long")
    left = (probes.join(hot, point_keys, "left")
            .withColumn("_b", F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))).otherwise(zero))
            .drop("_hot"))
    if "_requests" in ranked.columns:
        right, split = ranked, F.col("_requests") > threshold
    else:
        right, split = ranked.join(hot, point_keys, "left"), F.col("_hot")
    last = F.when(split, F.lit(buckets - 1).cast("long")).otherwise(zero)
    right = right.withColumn("_b", F.explode(F.sequence(zero, last))).drop("_requests", "_hot")
    return left.join(right, [*point_keys, "_b"], "inner").drop("_b")


def _point_ranked(points: DataFrame, places: DataFrame, radius, point_keys, extra_keys=()):
    pairs = radius_join(points, places, radius, point_keys=point_keys,
                        point_lat="lat", point_lon="lng", extra_keys=extra_keys)
    return rank_by_distance(pairs, point_keys)


def _with_named(df: DataFrame, columns) -> list[str]:
    """``columns`` and, where ``df`` has it, ``named``: the ids of the only results that a request asks for."""
    return [*columns, *(["named"] if "named" in df.columns else [])]


def clinic_search(requests: DataFrame, facilities: DataFrame,
                  radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """Facilities with the requested department within ``radius_km``, nearest first.

    Closed facilities are kept and flagged with ``is_open`` at the request's
    local time; name and address follow the request language.
    """
    probes = routed_probes(requests, "clinic", _with_named(requests, CLINIC_PROBE_COLUMNS)).filter(F.col("department").isNotNull())
    return clinic_answers(probes, facilities, radius_km)


def clinic_demand_gaps(requests: DataFrame, facilities: DataFrame) -> DataFrame:
    """Clinic searches per department, weekday and hour that found no clinic or only closed ones."""
    probes = routed_probes(requests, "clinic", CLINIC_PROBE_COLUMNS).filter(F.col("department").isNotNull())
    found = clinic_answers(probes, facilities).groupBy("request_id").agg(F.max("is_open").alias("any_open"))
    return (probes.join(found, "request_id", "left")
            .groupBy("department", (F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("any_open").isNull()).alias("n_none_near"),
                 F.count_if(~F.col("any_open")).alias("n_all_closed")))


CLINIC_POINT_KEYS = ["lat", "lng", "department"]


def clinic_pairs(points: DataFrame, facilities: DataFrame, radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """Facilities with each point's department within ``radius_km`` of it."""
    places = department_places(facilities).select("hpid", "code", "lat", "lon")
    return radius_join(points, places, radius_km, point_keys=CLINIC_POINT_KEYS, point_lat="lat", point_lon="lng",
                       extra_keys=[("department", "code")])


def clinic_answers(probes: DataFrame, facilities: DataFrame,
                   radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """Answers for already-normalized clinic probes (used by batch and stream)."""
    places = department_places(facilities).select("hpid", "code", "lat", "lon", "name", "name_en", "addr", "addr_en", "tel", "hours",
                                                  slot_seconds("hours").alias("seconds"))
    found = pairs_near(probes.select(*_with_named(probes, CLINIC_PROBE_COLUMNS)), places, radius_km, spread_by=["request_id"],
                       extra_keys=[("department", "code")], ranked=True)
    return found.select(
        "request_id", "hpid", "rank",
        localized("language", F.col("place.name"), F.col("place.name_en")).alias("name"),
        localized("language", F.col("place.addr"), F.col("place.addr_en")).alias("address"),
        "language", "place.tel", "place.lat", "place.lon", "distance_km",
        is_open_by_seconds("place.seconds", "at").alias("is_open"), "place.hours")


def emergency_room_search(requests: DataFrame, facilities: DataFrame,
                          radius_km: float = ER_RADIUS_KM, gathered: Column | None = None) -> DataFrame:
    """Emergency rooms within ``radius_km`` of each emergency request, nearest first.

    With ``gathered``, made of the facility ``place`` and its ``distance_km``, there is
    one row per request instead, which has the array ``found`` of them.
    """
    probes = routed_probes(requests, "emergency", _with_named(requests, ["request_id", "lat", "lng", "language"]))
    if gathered is not None:
        return gather_near(probes, emergency_rooms(facilities), radius_km, gathered, spread_by=["request_id"])
    ers = emergency_rooms(facilities).select("hpid", "lat", "lon", "name", "name_en", "addr", "addr_en")
    return pairs_near(probes, ers, radius_km, spread_by=["request_id"], ranked=True).select(
        "request_id", "hpid", "rank",
        localized("language", F.col("place.name"), F.col("place.name_en")).alias("name"),
        localized("language", F.col("place.addr"), F.col("place.addr_en")).alias("address"),
        "language", "place.lat", "place.lon", "distance_km")


BED_POINT_KEYS = ["lat", "lng", "radius_km"]


def rooms_with_beds(facilities: DataFrame, bed_status: DataFrame) -> DataFrame:
    """Positions of ERs that have a bed-status row, with that row's name, er_tel, updated_at and beds."""
    return (emergency_rooms(facilities).select("hpid", "lat", "lon")
            .join(bed_status.select("hpid", "name", "er_tel", "updated_at", "beds"), "hpid", "inner"))


def point_bed_candidates(points: DataFrame, facilities: DataFrame, bed_status: DataFrame) -> DataFrame:
    """ERs with a bed-status row within ``radius_km`` of each point, ranked by distance.

    Keeps every point column and adds hpid, rank, the bed row's name, er_tel,
    updated_at and beds, and distance_km.
    """
    found = pairs_near(points, rooms_with_beds(facilities, bed_status), "radius_km", spread_by=BED_POINT_KEYS, ranked=True)
    return found.select(*points.columns, "hpid", "rank", "place.name", "place.er_tel", "place.updated_at", "place.beds", "distance_km")


def bed_points(probes: DataFrame) -> DataFrame:
    """Distinct points and radii of bed searches, with their request counts."""
    return search_points(probes.filter(F.col("radius_km").isNotNull()), BED_POINT_KEYS)


def bed_candidates(probes: DataFrame, facilities: DataFrame, bed_status: DataFrame,
                   gathered: Column | None = None, of_room: dict[str, Column] | None = None) -> DataFrame:
    """ERs with a bed-status row within each probe's ``radius_km``, ranked by distance, by request_id.

    With ``gathered``, made of the room ``place`` and its ``distance_km``, there is one
    row per probe instead, which has the array ``found`` of them, nearest first.
    ``of_room`` adds columns to rooms that are worked out once for all probes.
    """
    rooms = rooms_with_beds(facilities, bed_status)
    if gathered is not None:
        return gather_near(probes, rooms.withColumns(of_room or {}), "radius_km", gathered, spread_by=["request_id"])
    found = pairs_near(probes.select(*_with_named(probes, ["request_id", *BED_POINT_KEYS])), rooms, "radius_km",
                       spread_by=["request_id"], ranked=True)
    return found.select("request_id", "hpid", "rank", "place.name", "place.er_tel", "place.updated_at", "place.beds", "distance_km")


def emergency_bed_search(requests: DataFrame, facilities: DataFrame,
                         bed_status: DataFrame) -> DataFrame:
    """ERs with a bed-status row within each bed request's radius, nearest first."""
    return bed_candidates(routed_probes(requests, "beds", _with_named(requests, ["request_id", "lat", "lng", "radius_km"])),
                          facilities, bed_status)


def _scored(candidates: DataFrame) -> DataFrame:
    """Adds ``free_beds``, ``score`` and ``merit``: the score, or where that is 0 a smaller number the farther the room is."""
    free = F.greatest(F.coalesce(F.col("beds.hvec"), F.lit(0)), F.lit(0))
    return (candidates.withColumn("free_beds", free.cast("int"))
            .withColumn("score", F.col("free_beds") / (1.0 + F.col("distance_km")))
            .withColumn("merit", F.when(F.col("free_beds") > 0, F.col("score")).otherwise(-micro_km("distance_km").cast("double"))))


def choose_emergency_room(points: DataFrame, facilities: DataFrame, bed_status: DataFrame) -> DataFrame:
    """One ER per point, weighing free general ER beds against distance.

    ``free_beds = max(coalesce(hvec, 0), 0)`` (a missing counter struct gives
    0) and ``score = free_beds / (1 + distance_km)``; the highest score wins,
    ties go to the nearer room (6 places), then the smaller id.

    Candidates grow with both tables, so they are never sorted or stored: a first
    turn keeps one number per point, the best room's merit, and a second one
    finds the few rooms that reach it.
    """
    keys = points.columns
    best = _scored(point_bed_candidates(points, facilities, bed_status)).groupBy(*keys).agg(F.max("merit").alias("best"))
    rivals = _scored(point_bed_candidates(best, facilities, bed_status)).filter("merit = best")
    key = F.struct((-F.col("score")).alias("s"), micro_km("distance_km").alias("d"), F.col("hpid").alias("h"))
    return (rivals.groupBy(*keys).agg(F.min_by(F.struct("hpid", "distance_km", "free_beds", "score"), key).alias("b"))
            .select(*keys, "b.*"))


def emergency_recommendation(requests: DataFrame, facilities: DataFrame,
                             bed_status: DataFrame) -> DataFrame:
    """Pick one ER per recommendation request from its bed-search candidates.

    Rooms are chosen per distinct point and radius; requests only get the
    choice, with a templated reason in English for language exactly 'en',
    otherwise Korean.
    """
    probes = routed_probes(requests, "recommend", RECOMMEND_PROBE_COLUMNS)
    points = bed_points(probes)
    best = choose_emergency_room(points, facilities, bed_status)
    metres = F.round(F.col("distance_km") * 1000).cast("long").cast("string")
    beds = F.col("free_beds").cast("string")
    reason_en = F.concat(F.lit("Best balance of free beds and distance: "), beds,
                         F.lit(" general ER beds free, "), metres, F.lit(" m away."))
    reason_ko = F.concat(F.lit("여유 병상과 거리를 함께 고려한 추천: 응급실 일반 병상 "), beds,
                         F.lit("개 여유, 거리 "), metres, F.lit("m."))
    return (join_back(probes, best, points, BED_POINT_KEYS)
            .select("request_id", "hpid", "distance_km", "free_beds", "score", "language",
                    F.when(F.col("language") == "en", reason_en).otherwise(reason_ko).alias("reason")))


def request_pairs(requests: DataFrame, facilities: DataFrame,
                  radius_km: float = CLINIC_RADIUS_KM, ranked: bool = False) -> DataFrame:
    """Every (request, facility) pair within ``radius_km``, any route."""
    probes = normalize_probes(requests, ["request_id", "lat", "lng"]).filter(valid_point("lat", "lng"))
    pairs = pairs_near(probes, facilities.select("hpid", "lat", "lon"), radius_km, spread_by=["request_id"], ranked=ranked)
    return pairs.select("request_id", "hpid", "distance_km", *(["rank"] if ranked else []))


def ranked_request_pairs(requests: DataFrame, facilities: DataFrame,
                         radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """:func:`request_pairs` with each request's results ranked by distance."""
    return request_pairs(requests, facilities, radius_km, ranked=True)


# Cells in which places are counted, from a quarter of the search radius down by halves, to find a radius that is
# sure to hold enough of them. The smallest is under a metre wide for a radius of 5 km.
SURE_SIZES = 12


def _with_sure_radius(points: DataFrame, places: DataFrame, k: int, max_km: float) -> tuple[DataFrame, list[float]]:
    """Adds ``_radius``, within which each point has ``k`` places for sure, at most ``max_km``; and cell sizes that fit these radii.

    Places are counted in cells of several sizes.  Where a point's own cell holds
    ``k`` places, they are no farther away than its farthest corner.  The smallest such
    cell holds few more than ``k``, however many places there are.  For points at the
    edge of a town, large cells remember the nearest cell that holds ``k``.
    """
    sizes = [max_km / 4 / 2**i for i in range(SURE_SIZES)]
    crowded = materialize(own_cell(in_all_sizes(places.select("lat", "lon"), sizes), "size").groupBy("size", "cy", "cx")
                          .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).drop("_n"), "crowded_cells")
    least = crowded.agg(F.min("size")).first()[0]
    lat, lon = cell_center("size")
    towns = (crowded.filter(F.col("size") >= sizes[1]).select("size", lat.alias("_lat"), lon.alias("_lon"))
             .withColumn("_km", whole_cell_km("size", "_lat", "_lon")).withColumn("size", F.lit(sizes[0])))
    near = covering_cells(towns, F.lit(max_km), "size", "_lat", "_lon")
    nearest = F.min_by(F.struct("_lat", "_lon", "_km"), haversine_km(*cell_center("size"), "_lat", "_lon") + F.col("_km"))
    named = near.groupBy("size", "cy", "cx").agg(nearest.alias("_town"))
    known = materialize(crowded.withColumn("_own", F.lit(True)).unionByName(named.withColumn("_own", F.lit(False)), allowMissingColumns=True), "known_cells")
    cells = own_cell(in_all_sizes(points, sizes), "size", "lat", "lng").join(known, ["size", "cy", "cx"], "left")
    # A thousandth is added so that no place outside ties with the last one inside.
    sure = F.min(F.when(F.col("_own"), whole_cell_km("size", "lat", "lng")).otherwise(haversine_km("lat", "lng", "_town._lat", "_town._lon") + F.col("_town._km")) + 0.001)
    bounded = cells.groupBy(*points.columns).agg(F.least(F.coalesce(sure, F.lit(max_km)), F.lit(max_km)).alias("_radius"))
    return bounded, [max_km, max_km / 2, *[s + 0.001 for s in sizes if least is not None and s >= least]]


def nearest_k(points: DataFrame, places: DataFrame, point_keys, k: int, max_km: float) -> DataFrame:
    """The ``k`` nearest places within ``max_km`` of each point, ranked 1..k, with the whole ``place``.

    Every point is answered by one search.  In dense areas its radius is small,
    so the number of candidate pairs follows the size of the answer instead of
    the search area, and pairs are ranked where they meet.  ``point_keys`` tell points apart.
    """
    bounded, sizes = _with_sure_radius(points, places, k, max_km)
    pairs = pairs_near(materialize(bounded, "search_radii"), places, "_radius", spread_by=point_keys, ranked=True, cell_km=sizes)
    return pairs.filter(F.col("rank") <= k).drop("_radius")


def nearest_facilities(requests: DataFrame, facilities: DataFrame, k: int = 10,
                       max_km: float = 5.0, er_only: bool = False) -> DataFrame:
    """The ``k`` nearest facilities within ``max_km`` of every request point."""
    probes = normalize_probes(requests, ["request_id", "lat", "lng"]).filter(valid_point("lat", "lng"))
    places = (emergency_rooms(facilities) if er_only else facilities).select("hpid", "lat", "lon", "name", "er_tel")
    return (nearest_k(probes, places, ["request_id"], k, max_km)
            .select("request_id", "hpid", "rank", "place.name", "place.er_tel", "distance_km"))


def nearest_place(points: DataFrame, places: DataFrame, point_keys) -> DataFrame:
    """Nearest place (ties to the smaller id) for each point, at any distance.

    Each place names itself to the cells around it, in grids of all sizes, and a
    cell remembers one of them.  The places that a point's own cells remember
    are close to the nearest one, so the smallest of their distances is the
    radius of a join that finds it among few candidates.
    """
    lat, lon = canonical_lat_lon(F.col("lat"), F.col("lon"))
    placed = places.filter(haversine_km("lat", "lon", "lat", "lon") == 0).select("hpid", lat.alias("lat"), lon.alias("lon"))
    named = covering_cells(in_all_sizes(placed, CELL_SIZES_KM), F.col("size"), "size")
    known = named.groupBy("size", "cy", "cx").agg(F.min(F.struct("hpid", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))).alias("_p"))
    own = own_cell(in_all_sizes(points.select(*point_keys), CELL_SIZES_KM), "size", "lat", "lng").join(known, ["size", "cy", "cx"])
    reach = F.min(haversine_km("lat", "lng", "_p._lat", "_p._lon")) + 1e-6
    bounded = own.groupBy(*point_keys).agg(reach.alias("_radius"))
    pairs = radius_join(bounded, places, "_radius", point_keys=point_keys, point_lat="lat", point_lon="lng")
    best = F.min_by(F.struct("hpid", "distance_km"), F.struct("distance_km", "hpid"))
    return (pairs.groupBy(*point_keys).agg(best.alias("b"))
            .select(*point_keys, F.col("b.hpid").alias("nearest_hpid"), F.col("b.distance_km").alias("nearest_km")))


def er_coverage_gaps(requests: DataFrame, facilities: DataFrame,
                     radius_km: float = ER_RADIUS_KM) -> DataFrame:
    """Emergency requests with no ER within ``radius_km``, with the nearest ER anywhere."""
    probes = routed_probes(requests, "emergency", ["request_id", "origin", "lat", "lng"])
    point_keys = ["lat", "lng"]
    ers = emergency_rooms(facilities).select("hpid", "lat", "lon")
    points = probes.select(*point_keys).distinct()
    covered = radius_join(points, ers, radius_km, point_keys=point_keys,
                          point_lat="lat", point_lon="lng").select(*point_keys).distinct()
    gaps = points.join(covered, point_keys, "left_anti")
    nearest = nearest_place(gaps, ers, point_keys)
    return (probes.join(gaps, point_keys, "left_semi")
            .join(nearest, point_keys, "left")
            .select("request_id", "origin", "lat", "lng", "nearest_hpid", "nearest_km"))


def facility_detail(requests: DataFrame, facilities: DataFrame) -> DataFrame:
    """Full directory record per detail request, with the open flag at its time."""
    probes = normalize_probes(requests.filter(F.col("route") == "detail"), ["request_id", "hpid", "at"])
    cols = [c for c in facilities.columns]
    # One facility may draw a large share of lookups: split it like a hot point.
    return (join_back(probes, facilities, search_points(probes, ["hpid"]), ["hpid"])
            .select("request_id", *cols, is_open("hours", "at").alias("is_open")))


def pair_distances(requests: DataFrame, facilities: DataFrame) -> DataFrame:
    """Distance between each detail request's point and the facility it names."""
    reqs = (requests.filter(F.col("route") == "detail").dropDuplicates(["request_id"])
            .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("request_id", "hpid", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng")))
    fac = facilities.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("hpid", "lat", "lon")
    return (join_back(reqs, fac, search_points(reqs, ["hpid"]), ["hpid"])
            .select("request_id", "hpid", haversine_km("r_lat", "r_lng", "lat", "lon").alias("distance_km")))


def clinic_search_counts(requests: DataFrame, facilities: DataFrame, radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """Results per clinic search request, zero included, counted once per point and department."""
    probes = routed_probes(requests, "clinic", ["request_id", *CLINIC_POINT_KEYS]).filter(F.col("department").isNotNull())
    points = search_points(probes, CLINIC_POINT_KEYS)
    hits = clinic_pairs(points, facilities, radius_km).groupBy(*CLINIC_POINT_KEYS, "_requests").agg(F.count(F.lit(1)).alias("hits"))
    found = join_back(probes, hits, points, CLINIC_POINT_KEYS).select("request_id", "hits")
    ids = requests.filter(F.col("route") == "clinic").select("request_id").distinct()
    return ids.join(found, "request_id", "left").select("request_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
