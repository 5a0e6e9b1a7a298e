"""The whole corpus pipeline on documents made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm import bpe
from carepulse.llm.tables import as_files, keep_rows, with_row_key

WORDS = ["river", "stone", "lamp", "seven", "cloud", "harbour", "mint", "valley", "ember", "quiet", "signal", "north"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row_file string, _row_index long"


def made_text(seed, n=80):
    r = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(r.integers(40)) for i in r.integers(0, len(WORDS), n))


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    texts = {k: made_text(k) for k in range(120)}
    texts |= {200 + k: made_text(k).upper() for k in range(5)} | {300 + k: made_text(k, 80) + " end" for k in range(5, 10)}
    texts |= {400 + k: "$$$ ### " * 40 for k in range(4)} | {500: None, 501: "", 502: made_text(9, 60_000)}
    rows = [(k, t, "en" if k % 9 else None, f"s{k % 3}" if k % 7 else None, None, "clash", 7) for k, t in texts.items()]
    base = str(tmp_path)
    spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    codec, found = bpe.Codec(bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])), {}
    for r in corpus_pipeline.run(spark, base).collect():
        found.setdefault(r.doc_id, []).append(codec.decode(r.ids))
    assert all(len(v) <= 3 and set(v) == {texts[k]} for k, v in found.items())
    assert not found.keys() & {400, 401, 402, 403}
    # One of every group of copies and near copies at most, and most groups are played.
    groups = [k if k < 200 else k - 200 if k < 300 else k - 300 if k < 400 else k for k in found]
    assert len(groups) == len(set(groups)) > 90

    none = tmp_path / "none"
    for table in ("documents", "labels"):
        spark.read.parquet(f"{base}/{table}.parquet").limit(0).write.parquet(f"{none}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(none)).count() == 0


def test_kept_rows_keep_columns_of_any_name(spark):
    docs = as_files(spark.createDataFrame([(k, "mine", -k) for k in range(6)], "doc_id long, _row_file string, `a.b` long"))
    kept = keep_rows(docs, with_row_key(docs, "doc_id").filter(F.col("doc_id") % 2 == 0))
    assert sorted(map(tuple, kept.collect())) == [(k, "mine", -k) for k in (0, 2, 4)]
