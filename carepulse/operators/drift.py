"""Compare a full dump of the feed with the stored directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.functions.text import clean_feed_string, valid_key
from carepulse.operators.directory import facility_export
from carepulse.sources import feed

# The serial number says nothing about the facility.
COMPARED = sorted({*schemas.FULL_TEXT_FIELDS, *schemas.DIRECTORY_NUMBER_FIELDS} - {"hpid", "rnum"})


def dump_items(pages: DataFrame) -> DataFrame:
    """One item per id of a full dump: the last in page order."""
    items = feed.explode_items(feed.page_status(pages, feed.FULL))
    order = F.struct("page_no", "page_id", "pos")
    return items.groupBy("hpid").agg(F.max_by(F.struct(*COMPARED), order).alias("item")).select("hpid", "item.*")


def _comparable(rows: DataFrame) -> DataFrame:
    """Rows with a usable id; text cleaned, coordinates null where they aren't finite."""
    def value(name):
        if name in schemas.DIRECTORY_NUMBER_FIELDS:
            return F.when(F.abs(name) < float("inf"), F.col(name))
        return clean_feed_string(name)
    return rows.filter(valid_key("hpid")).select("hpid", F.struct(*[value(c).alias(c) for c in COMPARED]).alias("fields"))


def full_dump_drift(facilities: DataFrame, pages: DataFrame) -> DataFrame:
    """What differs between the stored directory and a full dump.

    A row per facility that only one side has (``not_in_dump`` or
    ``not_stored``), or whose fields differ (``changed``, with their names).
    """
    stored = _comparable(facility_export(facilities)).withColumnRenamed("fields", "stored")
    dumped = _comparable(dump_items(pages)).withColumnRenamed("fields", "dumped")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"dumped.{c}")), c) for c in COMPARED]))
    both = F.col("stored").isNotNull() & F.col("dumped").isNotNull()
    status = F.when(both, "changed").when(F.col("dumped").isNull(), "not_in_dump").otherwise("not_stored")
    return (stored.join(dumped, "hpid", "full_outer")
            .select("hpid", status.alias("status"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
            .filter((F.col("status") != "changed") | (F.size("changed_fields") > 0)))
