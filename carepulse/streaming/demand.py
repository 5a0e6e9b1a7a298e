"""Flag hours in which clinic searches for a department jump in one area, as requests arrive.

Each batch publishes how many new requests it brings per department, cell and
hour.  Spikes are worked out from the sum of all batches, so a request that
arrives late counts in its own hour and may add or withdraw a spike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse import schemas
from carepulse.functions.geo import valid_point
from carepulse.operators.hexjobs import with_cell
from carepulse.operators.ingest import ALL_CODES
from carepulse.streaming.clinics import unhandled_requests, with_day
from carepulse.streaming.publish import latest_batch, publish_batch

CELL = ["department", "q", "r"]
BASE_HOURS = 24
LEAST_REQUESTS = 5
COUNTS = "department string, q bigint, r bigint, hour timestamp_ntz, n bigint"


def demand_counts(requests: DataFrame, res: int = 6) -> DataFrame:
    """Clinic searches per department, cell and clock hour.

    A row without a department holds the earliest hour of any request.
    """
    hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour")
    asked = requests.filter(F.col("route") == "clinic").filter(valid_point("lat", "lng") & F.col("department").isin(ALL_CODES))
    counts = with_cell(asked, "lat", "lng", res).groupBy(*CELL, hour).agg(F.count(F.lit(1)).alias("n"))
    first = requests.agg(F.min("received_at").alias("received_at")).filter("received_at IS NOT NULL").select(hour)
    return counts.unionByName(first, allowMissingColumns=True)


def demand_spikes(counts: DataFrame) -> DataFrame:
    """Hours with at least ``LEAST_REQUESTS`` requests and more than three deviations above the mean of the day before.

    Hours without requests count as 0.  The comparison is made in whole numbers,
    so that equality is never a spike.
    """
    start = counts.filter("department IS NULL").select(F.min("hour")).scalar()
    hours = F.unix_date(F.to_date("hour")) * 24 + F.hour("hour")
    day_before = Window.partitionBy(*CELL).orderBy("at").rangeBetween(-BASE_HOURS, -1)
    total, squares = (F.coalesce(F.sum(c).over(day_before), F.lit(0)) for c in (F.col("n"), F.col("n") * F.col("n")))
    rated = (counts.filter("department IS NOT NULL").groupBy(*CELL, "hour").agg(F.sum("n").alias("n"))
             .withColumn("at", hours).withColumns({"total": total, "spread": BASE_HOURS * squares - total * total}))
    above = BASE_HOURS * F.col("n") - F.col("total")
    return (rated.filter((F.col("n") >= LEAST_REQUESTS) & (above > 0) & (above * above > 9 * F.col("spread")))
            .filter(F.col("hour") >= start + F.make_dt_interval(hours=F.lit(BASE_HOURS)))
            .select(*CELL, "hour", "n", (F.col("total") / BASE_HOURS).alias("mean"), (F.sqrt("spread") / BASE_HOURS).alias("sd")))


def demand_batch_writer(out_dir: str):
    log_dir = f"{out_dir.rstrip('/')}_handled"

    def process(batch: DataFrame, batch_id: int) -> None:
        new = unhandled_requests(with_day(batch), log_dir, batch_id).dropDuplicates(["request_id"])
        publish_batch(demand_counts(new), out_dir, batch_id)
        publish_batch(new.select("request_id", "_day"), log_dir, batch_id)
    return process


def start_demand_stream(spark: SparkSession, requests: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``requests`` is the folder, file or glob where request files land."""
    reader = spark.readStream.schema(schemas.SEARCH_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(requests).writeStream.foreachBatch(demand_batch_writer(out_dir))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def current_spikes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Spikes among all requests published so far."""
    if latest_batch(spark, out_dir) is None:
        return demand_spikes(spark.createDataFrame([], COUNTS))
    return demand_spikes(spark.read.parquet(out_dir).drop("batch_id"))
