"""Jobs over landed feed pages: item cleaning, run reports and bed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.text import clean_feed_string, valid_key
from carepulse.sources import feed

CLEANED_TEXT_FIELDS = [f for f in schemas.DIRECTORY_TEXT_FIELDS if f != "hpid"] + ["rnum"]


def valid_key_filter(items: DataFrame, key: str = "hpid") -> DataFrame:
    """Drop items whose id is null, blank or exactly 'null'; ids stay untrimmed."""
    return items.filter(valid_key(key))


def clean_feed_strings(items: DataFrame) -> DataFrame:
    """Null, 'null' and blank text become NULL; other text fields are trimmed."""
    return items.select(*[clean_feed_string(c).alias(c) if c in CLEANED_TEXT_FIELDS else F.col(c)
                          for c in items.columns])


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Usable pages of every directory and bed run, with their item counts."""
    out = []
    for kind in (feed.DIRECTORY, feed.BEDS):
        st = feed.usable_status(feed.page_status(pages, kind).drop("_items"), kind).filter("usable")
        out.append(st.select("page_id", "feed", "run_id", "qd", "page_no", "n_items"))
    return out[0].unionByName(out[1])


def feed_run_report(pages: DataFrame) -> DataFrame:
    """Per run: pages landed, failed, empty, usable, usable items and the stop page."""
    out = []
    for kind in (feed.DIRECTORY, feed.BEDS):
        st = feed.usable_status(feed.page_status(pages, kind).drop("_items"), kind)
        out.append(st.groupBy("run_id").agg(
            F.max("feed").alias("feed"), F.max("qd").alias("qd"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.count(F.lit(1)).alias("pages"),
            F.count_if("failed").alias("failed_pages"),
            F.count_if("empty").alias("empty_pages"),
            F.count_if("usable").alias("usable_pages"),
            F.coalesce(F.sum(F.when(F.col("usable"), F.col("n_items"))), F.lit(0))
            .cast("long").alias("usable_items"),
            F.min(F.when(F.col("failed") | F.col("empty"), F.col("page_no"))).alias("stop_page")))
    return out[0].unionByName(out[1])


BED_RECORD_COLUMNS = ["page_id", "run_id", "page_no", "pos", "hpid", "name", "er_tel", "hvidate",
                      "updated_at", "beds"]


def reading_time(hvidate) -> F.Column:
    """``yyyyMMddHHmmss`` as timestamp_ntz: 14 ASCII digits and a real date, else null."""
    h = F.col(hvidate) if isinstance(hvidate, str) else hvidate

    def part(a, n):
        return F.substring(h, a, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                  part(13, 2))
    return F.when(h.rlike(r"^[0-9]{14}\z"), ts)


def bed_records(items: DataFrame) -> DataFrame:
    """Shape bed items: typed reading time and the fourteen counters packed."""
    return items.select(
        "page_id", "run_id", "page_no", "pos", "hpid",
        F.col("dutyName").alias("name"), F.col("dutyTel3").alias("er_tel"), "hvidate",
        reading_time("hvidate").alias("updated_at"),
        F.struct(*[F.col(c) for c in schemas.BED_COUNTERS]).alias("beds"),
        *[c for c in ("run_start", "fetched_at") if c in items.columns])


def detail_lookup(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Detail records (39 text fields) of landed detail pages for the requested ids.

    ``ids`` holds an ``hpid`` column; matching is exact.  When several pages
    hold the same id, the most recently fetched one is kept (``max_by`` per
    id, a partial aggregate).
    """
    items = feed.explode_items(feed.page_status(pages, feed.DETAIL))
    latest = (items.groupBy("hpid")
              .agg(F.max_by(F.struct(*schemas.DETAIL_FIELDS[1:]),
                            F.struct("fetched_at", "page_id", "pos")).alias("d"))
              .select("hpid", "d.*"))
    return latest.join(ids.select("hpid").distinct(), "hpid", "left_semi")


def nearby_items(pages: DataFrame, spread: bool = False) -> DataFrame:
    """Facilities named by landed replies of the feed's nearby lookup, nearest first as the feed lists them.

    ``spread`` tells that the replies are spread over many tasks already.
    """
    items = feed.explode_items(feed.page_status(pages, feed.NEARBY, spread))
    return items.select("page_id", "run_id", "page_no", "pos", "hpid", F.col("dutyName").alias("name"),
                        F.col("dutyTel3").alias("er_tel"), F.col("distance").alias("distance_km"))
