"""Keep bed status current from bed feed pages arriving as a stream.

Pages of a poll run may arrive in any batches and any order, and a page that
arrives later can end a run before pages that were applied already.  Each batch
therefore adds its parsed pages to a log, works out again the runs it touches
from all their pages, and upserts their items into the last bed status.  Where
the item that a room took its values from is no longer usable, the room is
rebuilt from the log.

Every status row keeps the order key of its item, so runs merge by arrival as in
the batch job.  There is no watermark and no expiry: the status is one row per
room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse import schemas
from carepulse.operators import beds
from carepulse.session import materialize
from carepulse.sources import feed
from carepulse.streaming.publish import batch_path, latest_batch, publish_batch

PRODUCTION_TRIGGER = {"processingTime": "5 minutes"}
INITIAL = -1


def _log(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}_pages"


def _status(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(batch_path(state_dir, batch_id))


def _logged_pages(spark: SparkSession, state_dir: str, until: int | None = None) -> DataFrame:
    pages = spark.read.parquet(_log(state_dir))
    return (pages if until is None else pages.filter(F.col("batch_id") <= until)).drop("batch_id")


def _records(pages: DataFrame) -> beds.BedBatch:
    """Records of the usable pages among all pages of some runs."""
    return beds.split_records(beds.in_order(feed.with_usable(pages, feed.BEDS).filter("usable")))


def bed_batch_writer(state_dir: str):
    """The ``foreachBatch`` function: log the pages of one batch and bring the status up to date."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish_batch(feed.page_status(batch, feed.BEDS), _log(state_dir), batch_id)
        runs = spark.read.parquet(batch_path(_log(state_dir), batch_id)).select("run_id").distinct()
        # The bounds let the scan skip the files of other runs.
        first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()
        if first is None:
            return
        pages = _logged_pages(spark, state_dir, batch_id)
        touched = materialize(_records(pages.filter(F.col("run_id").between(first, last)).join(runs, "run_id", "left_semi")).applied, "bed_items")
        status = _status(spark, state_dir, latest_batch(spark, state_dir, before=batch_id))
        if "_ord" in status.columns:
            taken = status.select("hpid", F.col("_ord").alias("ord"), F.col("_ord.run_id").alias("run_id")).join(runs, "run_id", "left_semi")
            withdrawn = materialize(taken.join(touched.select("hpid", "ord"), ["hpid", "ord"], "left_anti").select("hpid"), "withdrawn")
            if not withdrawn.isEmpty():
                stored = _status(spark, state_dir, INITIAL).join(withdrawn, "hpid", "left_semi")
                status = (status.join(withdrawn, "hpid", "left_anti").unionByName(stored, allowMissingColumns=True))
                touched = touched.unionByName(_records(pages).applied.join(withdrawn, "hpid", "left_semi"))
        publish_batch(beds.upsert_beds(status, touched, keep_order=True), state_dir, batch_id)
    return process


def start_bed_stream(spark: SparkSession, pages_dir: str, initial: DataFrame, state_dir: str,
                     checkpoint: str, trigger: dict | None = None, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the bed-status stream over the page files in ``pages_dir``.

    ``trigger`` defaults to polling every five minutes; tests pass
    ``{"availableNow": True}``.  ``initial`` is the stored bed status of the
    first start; restarts go on from the copy kept in ``state_dir``.
    """
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(pages_dir).filter(F.col("feed") == feed.BEDS)
    publish_batch(initial.select(*schemas.BED_STATUS_COLUMNS), state_dir, INITIAL)
    return (pages.writeStream
            .foreachBatch(bed_batch_writer(state_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or PRODUCTION_TRIGGER))
            .start())


def current_bed_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest published bed status (the initial table before any batch)."""
    return _status(spark, state_dir, latest_batch(spark, state_dir)).select(*schemas.BED_STATUS_COLUMNS)


def set_aside_items(spark: SparkSession, state_dir: str) -> DataFrame:
    """Items of usable pages that weren't applied: a null id or an invalid reading time."""
    return _records(_logged_pages(spark, state_dir)).quarantined
