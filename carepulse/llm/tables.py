"""Reading corpora, identifying their rows, and cutting lineage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import materialize
from carepulse.sources.tables import table_path

ROW_KEY = ["row_file", "row_index"]


def read_corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def as_files(df: DataFrame) -> DataFrame:
    """``df`` itself if it scans files, else a copy written to the shared work folder."""
    try:
        df.select("_metadata.row_index")
        return df
    except AnalysisException:
        return materialize(df, "rows")


def with_row_key(df: DataFrame, *columns) -> DataFrame:
    """``columns`` of ``df`` plus the file and position of every row.

    The pair names a row even where ids are null or repeated, and stays the
    same when the files are read again.
    """
    return as_files(df).select(*columns, F.col("_metadata.file_path").alias("row_file"),
                               F.col("_metadata.row_index").alias("row_index"))


def keep_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` (see :func:`as_files`) that ``keys`` names, once for each time it names them."""
    # Names that no column of the table has.
    file, index, keep_file, keep_index = (max([*df.columns, ""], key=len) + end for end in ("_file", "_index", "_keep_file", "_keep_index"))
    named = keys.select(F.col("row_file").alias(keep_file), F.col("row_index").alias(keep_index))
    return (df.withColumns({file: F.col("_metadata.file_path"), index: F.col("_metadata.row_index")})
            .join(named, (F.col(f"`{file}`") == F.col(f"`{keep_file}`")) & (F.col(f"`{index}`") == F.col(f"`{keep_index}`")))
            .select(*[F.col(f"`{c}`") for c in df.columns]))
