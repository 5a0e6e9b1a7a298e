"""Plan clinic sites where most searches now find none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import hexgrid as hx
from carepulse.operators.hexjobs import with_cell
from carepulse.operators.ingest import ALL_CODES
from carepulse.operators.probes import routed_probes
from carepulse.operators.search import CLINIC_POINT_KEYS, CLINIC_RADIUS_KM, clinic_pairs, search_points
from carepulse.operators.spatial import radius_join
from carepulse.session import materialize

SITE = ["department", "q", "r"]


def unserved_points(requests: DataFrame, facilities: DataFrame, radius_km: float = CLINIC_RADIUS_KM) -> DataFrame:
    """Points and departments of clinic searches that find no clinic, with their number of searches."""
    probes = routed_probes(requests, "clinic", ["request_id", *CLINIC_POINT_KEYS]).filter(F.col("department").isin(ALL_CODES))
    points = search_points(probes, CLINIC_POINT_KEYS)
    return (points.join(clinic_pairs(points, facilities, radius_km).select(*CLINIC_POINT_KEYS).distinct(), CLINIC_POINT_KEYS, "left_anti")
            .withColumnRenamed("_requests", "n"))


def greedy_sites(cover: DataFrame) -> DataFrame:
    """Sites in the order in which a greedy choice takes them, with what each newly serves.

    ``cover`` has a row for each site (``department``, ``q``, ``r``) and each
    ``point`` that it reaches, with the point's number of searches ``n``.  A site
    that is the best choice of all points it reaches is taken at some time with
    just these points, whatever is chosen elsewhere.  So each round takes all such
    sites at once, and the order follows from what they serve.
    """
    left, chosen = materialize(cover, "cover"), []
    while not left.isEmpty():
        sums = left.groupBy(*SITE).agg(F.sum("n").alias("n_served"))
        offers = materialize(left.join(sums, SITE), "offers")
        best = offers.groupBy("department", "point").agg(F.min(F.struct((-F.col("n_served")).alias("less"), "q", "r")).alias("best"))
        agreed = F.bool_and((F.col("q") == F.col("best.q")) & (F.col("r") == F.col("best.r")))
        taken = materialize(offers.join(best, ["department", "point"]).groupBy(*SITE, "n_served").agg(agreed.alias("agreed"))
                            .filter("agreed").drop("agreed"), "sites")
        chosen.append(taken)
        served = left.join(taken, SITE, "left_semi").select("department", "point").distinct()
        left = materialize(left.join(served, ["department", "point"], "left_anti"), "cover")
    sites = reduce(DataFrame.union, chosen) if chosen else left.select(*SITE, F.col("n").alias("n_served"))
    order = Window.partitionBy("department").orderBy(F.desc("n_served"), "q", "r")
    return sites.withColumn("rank", F.row_number().over(order))


def clinic_site_plan(requests: DataFrame, facilities: DataFrame, radius_km: float = CLINIC_RADIUS_KM, res: int = 7) -> DataFrame:
    """Where new clinics of each department would serve most of the searches that now find none.

    Possible sites are the centres of grid cells with such a search; a site
    serves those within ``radius_km``.  Sites are chosen one by one by what they
    newly serve, until nothing is left.
    """
    points = materialize(with_cell(unserved_points(requests, facilities, radius_km), "lat", "lng", res)
                         .withColumn("point", F.struct("lat", "lng")), "unserved")
    lat, lon = hx.cell_center("q", "r", res)
    sites = points.select(*SITE).distinct().select(F.col("department").alias("code"), "q", "r", lat.alias("lat"), lon.alias("lon"))
    cover = radius_join(points.drop("q", "r"), sites, radius_km, point_keys=CLINIC_POINT_KEYS, point_lat="lat", point_lon="lng",
                        extra_keys=[("department", "code")])
    chosen = greedy_sites(cover.select(*SITE, "point", "n"))
    return chosen.select("department", F.col("rank").cast("int").alias("rank"), "q", "r", lat.alias("center_lat"), lon.alias("center_lon"), "n_served")
