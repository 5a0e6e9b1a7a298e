"""A training corpus from raw documents, in five stages.

Each stage reads what the stage before it kept: documents of poor quality go,
then exact and near copies; the rest is mixed to the sources' target weights and
encoded.  All but the last return rows of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.bpe import encode_stage
from carepulse.llm.exact_dedup import drop_duplicates_stage
from carepulse.llm.mixture import mix_stage
from carepulse.llm.near_dedup import drop_near_duplicates_stage
from carepulse.llm.quality import keep_good_stage
from carepulse.llm.tables import read_corpus
from carepulse.session import materialize

STAGES = [
    ("quality", keep_good_stage),
    ("exact duplicates", drop_duplicates_stage),
    ("near duplicates", drop_near_duplicates_stage),
    ("source mixture", mix_stage),
    ("token ids", encode_stage),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the document table; each result is stored and read again."""
    docs = read_corpus(spark, base)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base), "corpus")
    return docs
