"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def facilities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "facilities")


def bed_status(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bed_status")


def feed_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_pages")


def search_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_requests")


def facility_edits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "facility_edits")


def facility_staging(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "facility_staging")


def chat_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "chat_requests")


def model_replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_replies")


def translation_replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "translation_replies")
