"""Duplicate audits and the duplicate merge over staged directory rows.

All counts are hash aggregates with partial aggregation; top lists are
``orderBy().limit()`` (a per-task top-k and a small final merge).  Nothing
gathers a whole id's rows in one place: department lists are exploded and
de-duplicated per (id, code) before they are regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.directory import department_counts


def duplicate_keys(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("hpid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def duplicate_names(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def duplicate_audit(staged: DataFrame) -> DataFrame:
    """One row: totals, distinct and duplicated ids and names, distinct codes.

    A null code inside a list counts as one code of its own.
    """
    per_id = staged.groupBy("hpid").agg(F.count(F.lit(1)).alias("n"))
    per_name = staged.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    codes = staged.select(F.explode("departments").alias("code")).groupBy("code").count()
    # Each figure is a scalar subquery over a partial aggregate; the row is
    # assembled from them without joining anything.
    figures = {
        "total_rows": staged.select(F.count(F.lit(1))).scalar(),
        "distinct_ids": per_id.select(F.count(F.lit(1))).scalar(),
        "duplicated_ids": per_id.select(F.count_if(F.col("n") > 1)).scalar(),
        "distinct_names": per_name.select(F.count(F.lit(1))).scalar(),
        "duplicated_names": per_name.select(F.count_if(F.col("n") > 1)).scalar(),
        "distinct_departments": codes.select(F.count(F.lit(1))).scalar(),
    }
    return staged.sparkSession.range(1).select(
        *[c.cast("long").alias(name) for name, c in figures.items()])


def _top(df: DataFrame, list_name: str, value, n: int, order) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.lit(list_name).alias("list"), F.row_number().over(w).cast("int").alias("position"),
                      value.cast("string").alias("value"), F.col("n").cast("long").alias("n"))


def audit_top_lists(staged: DataFrame) -> DataFrame:
    """Ten largest departments, ten duplicated ids (plus the rest), five duplicated names."""
    deps = _top(department_counts(staged), "department", F.col("code"), 10,
                [F.desc("n"), F.asc_nulls_first("code")])
    keys = duplicate_keys(staged)
    ids = _top(keys, "duplicate_id", F.col("hpid"), 10, [F.desc("n"), F.asc("hpid")])
    rest = (keys.agg(F.count(F.lit(1)).alias("c"))
            .filter(F.col("c") > 10)
            .select(F.lit("duplicate_id_rest").alias("list"), F.lit(1).alias("position"),
                    F.lit(None).cast("string").alias("value"), (F.col("c") - 10).cast("long").alias("n")))
    names = _top(duplicate_names(staged), "duplicate_name", F.col("name"), 5, [F.desc("n"), F.asc("name")])
    return deps.unionByName(ids).unionByName(rest).unionByName(names)


def duplicate_cleanup(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge rows sharing an id; returns (merged rows, one-row report).

    A single-row group is kept as it is.  A larger group takes every column
    from its lowest-``seq`` row and the sorted distinct codes of all its
    lists.  The report holds rows removed (sum of size - 1) and groups merged.
    """
    cols = staged.columns
    groups = (staged.groupBy("hpid")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min_by(F.struct(*[c for c in cols]), F.col("seq")).alias("_first")))
    codes = (staged.select("hpid", F.explode("departments").alias("code"))
             .filter(F.col("code").isNotNull()).distinct()
             .groupBy("hpid").agg(F.array_sort(F.collect_list("code")).alias("_codes")))
    merged = groups.join(codes, "hpid", "left")
    out = merged.select(*[
        (F.when(F.col("_n") > 1, F.coalesce("_codes", F.array().cast("array<string>")))
         .otherwise(F.col("_first.departments")).alias(c)) if c == "departments"
        else F.col(f"_first.{c}").alias(c) for c in cols])
    report = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("rows_removed"),
                        F.count_if(F.col("_n") > 1).cast("long").alias("groups_merged"))
    return out, report
