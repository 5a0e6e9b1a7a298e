"""Search requests as probes: de-duplication and request defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.geo import valid_point

# A strict ISO local date-time: yyyy-MM-ddTHH:mm, optional :ss with an optional
# 1-9 digit fraction, ASCII digits only and no zone or offset.  Range and
# calendar checks are left to the cast, which returns null for impossible
# values such as 30 February or hour 25.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"

DEFAULT_LANGUAGE = "ko"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Logged retries repeat whole rows, so a whole-row ``distinct`` (a hash
    aggregate with partial aggregation) removes them; it is cheaper than
    keeping the first row per id, which plans a sort-based aggregate.
    """
    return requests.distinct()


def normalize_language(c="language"):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_LANGUAGE)).otherwise(c)


def parse_local_time(raw="at_raw"):
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.rlike(ISO_LOCAL), raw.try_cast("timestamp_ntz"))


PROBE_COLUMNS = ["request_id", "received_at", "route", "origin", "lat", "lng", "department",
                 "language", "at", "radius_km", "hpid"]


def normalize_probes(requests: DataFrame, columns=None) -> DataFrame:
    """Fill request defaults, one row per request id.

    language becomes ``ko`` when null or empty (other values are kept as
    sent); ``at`` is the parsed local time, or the time the request was
    received when the text is missing or not a strict ISO local date-time.

    ``columns`` names the output columns a job needs (all by default).  Only
    their source columns are read and de-duplicated: retries are whole-row
    copies, so distinct projected rows that include ``request_id`` are still
    one row per request, and the scan reads no column the job does not use.
    """
    out = list(columns) if columns else PROBE_COLUMNS
    need = {"request_id"} | {c for c in out if c != "at"}
    if "at" in out:
        need |= {"at_raw", "received_at"}
    df = distinct_requests(requests.select(*[c for c in requests.columns if c in need]))
    if "language" in out:
        df = df.withColumn("language", normalize_language("language"))
    if "at" in out:
        df = df.withColumn("at", F.coalesce(parse_local_time("at_raw"), F.col("received_at")))
    return df.select(*out)


def routed_probes(requests: DataFrame, route: str, columns=None) -> DataFrame:
    """Normalized requests of one route whose point is usable."""
    cols = list(columns) if columns else PROBE_COLUMNS
    extra = [c for c in ("lat", "lng") if c not in cols]
    probes = normalize_probes(requests.filter(F.col("route") == route), cols + extra)
    return probes.filter(valid_point("lat", "lng")).select(*cols)
