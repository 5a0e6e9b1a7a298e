"""Radius join: every (point, place) pair within a great-circle radius.

Spark has no spatial join, and a bare distance predicate plans as a nested
loop.  This module turns the radius test into an equi-join on grid cells
followed by the exact distance filter:

* the grid has rows of equal height, and each row has as many cells as fit its
  widest parallel, so cells keep about the same size up to the poles;
* each place falls in exactly one cell of a grid, so no pair can be produced
  twice;
* each point expands to the cells of the latitude/longitude box that bounds its
  search circle.  With cells as large as the radius these are a few, wherever
  the point lies;
* where radii differ, places are in one grid of each of several sizes, and a
  point uses the smallest that its radius fits;
* the equi-join on the cell (plus any extra keys such as a department code)
  finds candidates, and the haversine filter keeps exact matches.

The box bound is lossless, so the result equals the filtered cross product
and does not depend on the cell size.

Skew: points are expected to be de-duplicated by the caller (one row per
distinct location), which collapses callers that repeat one point.  A cell
that is dense on both sides is split with ``salt`` buckets: the point side
hashes into one bucket and the place side is replicated into all of them, so
no single task has to pair every point and place of a hot cell.

Where points are many and each has a long result, :func:`pairs_near` turns this around: each place goes to all cells from which it
can be reached, and a point stays whole in its own cell.  Only points and places
are shuffled, never pairs, whose number grows with the product of both tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.geo import EARTH_RADIUS_KM, haversine_km, micro_km
from carepulse.session import materialize

KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0

# Degrees added around every search box so rounding in the trigonometry can
# never push an in-radius place into an uncovered cell (about 1 cm).
BOX_PAD_DEG = 1e-7

DEFAULT_SALT = 4
LEAST_CELL_KM = 0.5

# Cell sizes for radii of any length; the last one is larger than the Earth.
CELL_SIZES_KM = tuple(4.0**k for k in range(9))


def canonical_lat_lon(lat: Column, lon: Column) -> tuple[Column, Column]:
    """A latitude outside [-90, 90] names a real point on the sphere.

    The distance formula accepts it, so cells are assigned from the
    equivalent in-range point: latitude folded through the pole and
    longitude turned by 180 degrees when the cosine changes sign.
    """
    in_range = lat.between(-90.0, 90.0)
    lat_c = F.when(in_range, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat)))))
    lon_c = F.when(in_range | (F.cos(F.radians(lat)) >= 0), lon).otherwise(lon + 180.0)
    return lat_c, lon_c


def _row(lat: Column, height: Column) -> Column:
    return F.floor((lat + 90.0) / height)


def _longest_parallel(row: Column, height: Column) -> Column:
    """Length of a row's longest parallel, in degrees of the equator."""
    return 360.0 * F.cos(F.radians(F.greatest(F.lit(0.0), row * height - 90.0, 90.0 - (row + 1) * height)))


def _cells_in_row(row: Column, height: Column) -> Column:
    """As many cells as fit the row's longest parallel, at least one."""
    return F.greatest(F.floor(_longest_parallel(row, height) / height), F.lit(1).cast("long"))


def _in_row(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180.0) / 360.0 * cells)


def own_cell(df: DataFrame, size: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Adds ``cy``/``cx``, the cell of each row in the grid of ``size`` km; rows without a position go."""
    lat_c, lon_c = canonical_lat_lon(F.col(lat), F.col(lon))
    height = F.col(size) / KM_PER_DEGREE
    cells = _cells_in_row(F.col("cy"), height)
    return (df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("cy", _row(lat_c, height)).withColumn("cx", F.pmod(_in_row(lon_c, cells), cells)))


def cell_center(size: str, row: str = "cy", cell: str = "cx") -> tuple[Column, Column]:
    """Latitude and longitude of a cell's centre."""
    height = F.col(size) / KM_PER_DEGREE
    return (F.col(row) + 0.5) * height - 90.0, (F.col(cell) + 0.5) * 360.0 / _cells_in_row(F.col(row), height) - 180.0


def whole_cell_km(size: str, lat: str, lon: str) -> Column:
    """Distance from a point, within which all of its own cell (see :func:`own_cell`) lies."""
    lat_c, lon_c = canonical_lat_lon(F.col(lat), F.col(lon))
    height = F.col(size) / KM_PER_DEGREE
    row, cells = _row(lat_c, height), _cells_in_row(_row(lat_c, height), height)
    farther = lambda x: F.greatest(x - F.floor(x), F.floor(x) + 1 - x)
    up, across = farther((lat_c + 90.0) / height) * height, farther((lon_c + 180.0) / 360.0 * cells) * 360.0 / cells
    half = lambda degrees: F.sin(F.radians(F.least(degrees, F.lit(180.0)) / 2))
    h = half(up) * half(up) + F.cos(F.radians(lat_c)) * _longest_parallel(row, height) / 360.0 * half(across) * half(across)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def covering_cells(df: DataFrame, radius: Column, size: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """A row for each cell (``cy``/``cx``) that may hold places within ``radius`` km."""
    height = F.col(size) / KM_PER_DEGREE
    reach = F.degrees(radius / EARTH_RADIUS_KM) + BOX_PAD_DEG
    ratio = F.sin(F.radians(reach)) / F.cos(F.radians(F.col(lat)))
    # Near a pole the circle crosses every meridian.
    half = F.when(F.abs(F.col(lat)) + reach >= 90.0, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    rows = F.sequence(F.greatest(_row(F.col(lat) - reach, height), F.lit(0).cast("long")),
                      F.least(_row(F.col(lat) + reach, height), F.floor(F.lit(180.0) / height)))
    cells = _cells_in_row(F.col("cy"), height)
    first, last = _in_row(F.col(lon) - F.col("_half"), F.col("_cells")), _in_row(F.col(lon) + F.col("_half"), F.col("_cells"))
    all_around = last - first + 1 >= F.col("_cells")
    spans = F.sequence(F.when(all_around, 0).otherwise(first), F.when(all_around, F.col("_cells") - 1).otherwise(last))
    return (df.withColumn("_half", half).withColumn("cy", F.explode(rows)).withColumn("_cells", cells)
            .withColumn("cx", F.explode(spans)).withColumn("cx", F.pmod("cx", "_cells")).drop("_half", "_cells"))


def fitting_size(radius: Column, sizes: Sequence[float]) -> Column:
    """The smallest of ``sizes`` that is at least ``radius``, or the largest one."""
    sizes = sorted(sizes)
    fitting = F.lit(sizes[-1])
    for size in reversed(sizes[:-1]):
        fitting = F.when(radius <= size, size).otherwise(fitting)
    return fitting


def in_all_sizes(df: DataFrame, sizes: Sequence[float]) -> DataFrame:
    """``df`` once for every cell size, in column ``size``."""
    return df.withColumn("size", F.explode(F.array(*[F.lit(float(s)) for s in sizes])))


def radius_join(points: DataFrame, places: DataFrame, radius, *,
                point_keys: Sequence[str],
                point_lat: str = "lat", point_lon: str = "lon",
                place_lat: str = "lat", place_lon: str = "lon",
                extra_keys: Sequence[tuple[str, str]] = (),
                cell_km: float | Sequence[float] | None = None,
                salt: int = DEFAULT_SALT) -> DataFrame:
    """Pairs of ``points`` and ``places`` with distance <= radius (inclusive).

    ``radius`` is a number (km) or the name of a point column.  Points with a
    null or negative radius, and places without a position, give no pairs.
    Extra equi-join keys are given as ``(point_column, place_column)``.
    ``cell_km`` is one cell size or several; the default fits the radius.  The
    output holds every point column, every place column except its
    position (prefixed ``place_``) and ``distance_km``.
    """
    if isinstance(radius, str):
        r, sizes = F.col(radius), CELL_SIZES_KM
    else:
        r, sizes = F.lit(float(radius)), (max(float(radius), LEAST_CELL_KM),)
    if cell_km is not None:
        sizes = tuple(cell_km) if isinstance(cell_km, Sequence) else (float(cell_km),)

    pts = points.filter(r.isNotNull() & (r >= 0)).withColumn("_size", fitting_size(r, sizes))
    pts = covering_cells(pts, r, "_size", point_lat, point_lon)
    pls = own_cell(in_all_sizes(places.withColumnsRenamed({place_lat: "place_lat", place_lon: "place_lon"}), sizes),
                   "size", "place_lat", "place_lon")
    # Place columns are renamed apart from the point columns so the join
    # condition and the output never depend on column lineage.
    pls = pls.select(*[F.col(c).alias(f"_pl_{c}") for c in pls.columns])
    matches = [F.col("cy") == F.col("_pl_cy"), F.col("cx") == F.col("_pl_cx")]
    if len(sizes) > 1:
        matches.append(F.col("_size") == F.col("_pl_size"))
    if salt > 1:
        pts = pts.withColumn("_salt", F.pmod(F.xxhash64(*point_keys), F.lit(salt)))
        pls = pls.withColumn("_pl_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
        matches.append(F.col("_salt") == F.col("_pl_salt"))
    matches += [F.col(a) == F.col(f"_pl_{b}") for a, b in extra_keys]
    dist = haversine_km(F.col(point_lat), F.col(point_lon), F.col("_pl_place_lat"), F.col("_pl_place_lon"))
    kept = [c for c in places.columns if c not in (place_lat, place_lon)] + ["place_lat", "place_lon"]
    place_out = [F.col(f"_pl_{c}").alias(c) for c in kept if c not in points.columns]
    return (pts.join(pls, matches)
            .select(*[F.col(c) for c in points.columns], *place_out, dist.alias("distance_km"))
            .filter(F.col("distance_km") <= r))


# Pairs that a task compares on average. Those in reach have to be sorted, each with its whole
# place, so this many must fit into a task's memory.
PAIRS_PER_TASK = 2_000_000
LEAST_PART_PAIRS = 10_000


def split_busy(rows: DataFrame, others: DataFrame, keys: Sequence[str], spread_by: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both tables dealt out by ``keys``, and the columns to join them on.

    The work is the number of pairs, which grows with the product of both tables,
    so pairs are counted by key first and the number of tasks follows them.  Keys
    with more pairs than a quarter of a task's share are split into parts: a row
    goes to one of them, by ``spread_by``, and ``others`` to all.
    """
    n = F.count(F.lit(1))
    sizes = rows.groupBy(*keys).agg(n.alias("_n")).join(others.groupBy(*keys).agg(n.alias("_m")), [*keys])
    sizes = materialize(sizes.withColumn("_pairs", F.col("_n") * F.col("_m")), "pair_counts")
    pairs = sizes.agg(F.sum("_pairs")).first()[0] or 0
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_TASK))
    share = max(pairs / (4 * tasks), LEAST_PART_PAIRS)
    busy = F.broadcast(sizes.select(*keys, F.least(F.ceil(F.col("_pairs") / share), "_n").alias("_parts")).filter("_parts > 1"))
    parts, on = F.coalesce("_parts", F.lit(1).cast("long")), [*keys, "_part"]
    rows = rows.join(busy, [*keys], "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts)).drop("_parts")
    others = others.join(busy, [*keys], "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return rows.repartition(tasks, *on), others.repartition(tasks, *on), on


def _dealt_out(points: DataFrame, places: DataFrame, radius_km: float | str, spread_by: Sequence[str], extra_keys: Sequence[tuple[str, str]],
               cell_km: Sequence[float] | None) -> tuple[DataFrame, DataFrame, list[str], Column]:
    """Points in their own cells, places in all cells from which they can be reached, the columns to join them on, and the radius."""
    if isinstance(radius_km, str):
        r, sizes = F.col(radius_km), cell_km or CELL_SIZES_KM
    else:
        r, sizes = F.lit(float(radius_km)), cell_km or (max(float(radius_km), LEAST_CELL_KM),)
    own = own_cell(points.withColumn("_size", fitting_size(r, sizes)), "_size", "lat", "lng")
    # Sizes are told apart by a whole number, and only where there are several: Spark deals rows out again to join them
    # on a double or a constant, to tasks whose number doesn't follow the pairs.
    grid = (F.col("_size") * 1_000_000).cast("long")
    lat, lon = canonical_lat_lon(F.col("lat"), F.col("lon"))
    # A position that isn't finite has no distance, not even from itself.
    placed = (places.filter(haversine_km("lat", "lon", "lat", "lon") == 0)
              .select(F.struct(*places.columns).alias("place"), *[F.col(b).alias(a) for a, b in extra_keys], lat.alias("_lat"), lon.alias("_lon")))
    around = covering_cells(in_all_sizes(placed, sizes), F.col("size"), "size", "_lat", "_lon").withColumnRenamed("size", "_size").drop("_lat", "_lon")
    own, around = (side.withColumn("_grid", grid).drop("_size") for side in (own, around))
    return *split_busy(own, around, [*(["_grid"] if len(sizes) > 1 else []), "cy", "cx", *[a for a, _ in extra_keys]], spread_by), r


def pairs_near(points: DataFrame, places: DataFrame, radius_km: float | str, *, spread_by: Sequence[str],
               extra_keys: Sequence[tuple[str, str]] = (), ranked: bool = False, cell_km: Sequence[float] | None = None) -> DataFrame:
    """Each point (``lat``, ``lng``) with each of ``places`` (``hpid``, ``lat``, ``lon``) within ``radius_km``, a number or a point column.

    Returns every point column, ``hpid``, ``distance_km`` and the whole ``place``.
    ``spread_by`` names the columns that tell points apart.  ``ranked`` adds the
    1-based ``rank`` of a place among its point's, by distance (6 places), then id.
    Where points have an array ``named``, only places whose ids it holds are returned
    then, with their ranks among all.  ``cell_km`` lists other cell sizes than the usual
    ones; the largest must be at least the largest radius.
    """
    if isinstance(radius_km, str):
        points = points.filter(F.col(radius_km) >= 0)
    own, around, on, r = _dealt_out(points, places, radius_km, spread_by, extra_keys, cell_km)
    km = haversine_km("lat", "lng", "place.lat", "place.lon")
    pairs = own.join(around.hint("merge"), on).withColumn("distance_km", km).filter(F.col("distance_km") <= r).withColumn("hpid", F.col("place.hpid"))
    found = [*points.columns, "hpid", "distance_km", "place"]
    if not ranked:
        return pairs.select(*found)
    # With the join's columns among its keys, the window finds each point's pairs in one task already.
    # Those that tell points apart come first, since sorting compares few rows beyond the first column.
    order = Window.partitionBy(*spread_by, *[c for c in on if c not in spread_by]).orderBy(micro_km("distance_km"), "hpid")
    if "named" in points.columns:
        pairs = pairs.withColumn("_named", F.array_contains("named", F.col("hpid")))
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    if "named" in points.columns:
        pairs, found = pairs.filter("_named"), [c for c in found if c != "named"]
    return pairs.select(*found, "rank")


def gather_near(points: DataFrame, places: DataFrame, radius_km: float | str, item: Column, *, spread_by: Sequence[str],
                cell_km: Sequence[float] | None = None) -> DataFrame:
    """Each point with the array ``found``: the ``item`` of every place within ``radius_km`` of it, nearest first.

    ``item`` is made of the point's columns, ``distance_km``, ``micro_km`` (see :func:`micro_km`) and the whole ``place``.
    Points without a place in reach have an empty array.  Results are gathered in the
    task that finds them, so neither they nor the arrays are shuffled.
    """
    own, around, on, r = _dealt_out(points, places, radius_km, spread_by, (), cell_km)
    around = around.withColumnsRenamed({c: f"_of_{c}" for c in on})
    km = haversine_km("lat", "lng", "place.lat", "place.lon")
    matches = [*[F.col(c) == F.col(f"_of_{c}") for c in on], km <= r]
    pairs = own.join(around.hint("merge"), matches, "left").withColumn("distance_km", km).withColumn("micro_km", micro_km("distance_km"))
    found = F.when(F.col("place").isNotNull(), F.struct("micro_km", "place.hpid", item.alias("item")))
    # A task that runs short of memory sorts these rows, so they only hold what is gathered.
    return (pairs.select(*points.columns, *on, found.alias("found")).groupBy(*points.columns, *on).agg(F.array_sort(F.collect_list("found")).alias("found"))
            .select(*points.columns, F.transform("found", lambda x: x["item"]).alias("found")))
