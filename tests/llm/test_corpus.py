"""Corpus operators against plain Python on small tables made up for the tests."""

import hashlib
import itertools
import os

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from carepulse.llm import bpe, exact_dedup, language_model, mixture, near_dedup, toxicity, warc
from carepulse.llm.fingerprints import edited_passages, fingerprint, likeness
from carepulse.llm.token_counts import count_document_tokens
from carepulse.llm.words import LOWER
from carepulse.operators import components
from carepulse.session import materialize


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, folded string"
WORDS = ["river", "stone", "Lamp", "über", "seven", "cloud", "harbour", "mint", "valley", "ember", "quiet", "signal"]


def made_text(seed, n):
    r = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(r.integers(40)) for i in r.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows():
    long = made_text(1, 400)
    texts = [None, "", " \n ", "one", "ONE", "ÉTÉ", "été", long, long.upper(), long + " and more", "a b", *[made_text(k, 60) for k in range(5, 25)]]
    out = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, None, "clash") for k, t in enumerate(texts)]
    return [*out, out[7], (None, "one", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return (text or "").encode().translate(LOWER)


def test_exact_duplicates(docs, none, rows):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(hashlib.sha256(fold(text)).hexdigest(), []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max(i for i in ids if i is not None))
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force(docs, none, rows):
    def shingles(text):
        words = fold(text).split()
        return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    texts = {i: shingles(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if texts[a] and texts[b] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(texts[r.doc_id]), group[r.doc_id])
    assert near_dedup.near_duplicates(none).count() == 0


def test_large_nodes_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BRANCHED_ABOVE", 2)
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 3)
    base = made_text(90, 100).split()
    texts = [" ".join(["start", *base[:k], f"changed{k}", *base[k + 1:]]) for k in range(0, 100, 4)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, made_text(91, 100), made_text(92, 100)])], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {k: 0 for k in range(25)} | {25: 25, 26: 26}


def test_deep_nodes_keep_similar_pairs(spark):
    # Made-up minwise tokens: the two members of a pair agree in four of five.
    r, pairs = np.random.default_rng(5), 400
    one = r.integers(0, 2**31 - 1, (pairs, near_dedup.HASHES))
    other = np.where(r.random(one.shape) < 0.8, one, r.integers(0, 2**31 - 1, one.shape))
    rows = [(2 * k + side, 100, tokens[k].tolist()) for side, tokens in enumerate((one, other)) for k in range(pairs)]
    tokens = spark.createDataFrame(rows, "set_id long, n_shingles long, tokens array<int>")
    members = tokens.select("set_id", F.col("set_id").alias("label"), "n_shingles", F.lit(0).alias("tree"),
                            F.floor(F.col("set_id") / 2).alias("node"))
    for level in range(3):
        members = near_dedup._leaves(members, tokens, 1, level).drop("branched", "tokens")
        members = materialize(members)
    together = members.groupBy("node").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).filter("a != b")
    # Three children at every level would keep half of the pairs.
    assert together.select("a").distinct().count() >= 0.65 * pairs


def test_block_links_connect_what_brute_force_connects():
    r = np.random.default_rng(5)
    for _ in range(50):
        core = r.integers(0, 2**40, 20).astype(np.uint64)
        sets = [np.unique(np.r_[core[r.random(20) < 0.93], r.integers(0, 2**40, r.integers(1, 4)).astype(np.uint64)]) for _ in range(8)]
        labels = np.array([0, 0, *range(2, 8)])
        def grouped(links, labels=labels):
            group = labels.copy()
            for a, b in links:
                group[group == group[b]] = group[a]
            return [list(group).index(g) for g in group]
        linked = [(a, b) for a, b in itertools.combinations(range(8), 2)
                  if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        found = near_dedup.block_links(labels, sets)
        assert set(found) <= set(linked) and grouped(found) == grouped(linked)


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 9)] + [(20, 30), (30, 25), (40, 40)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 10)} | {(20, 20), (30, 20), (25, 20)}


def test_mixture_meets_targets(docs, none, rows):
    found = mixture.mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert [r.size for r in found if r.doc_id == 0] == [0]
    again = mixture.mix_sources(docs).collect()
    assert sorted((str(r.doc_id), r.taken) for r in found) == sorted((str(r.doc_id), r.taken) for r in again)
    assert mixture.mix_sources(none).count() == 0


@pytest.mark.parametrize("sizes", [(10, 20, 100), (30, 60, 90), (1, 500, 2, 40, 40), (7, 7)])
def test_source_targets_equal_step_by_step_sharing(spark, sizes):
    rows = [(f"s{k}", n) for k, n in enumerate(sizes)]
    found = {r.source: r.target for r in mixture.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    left, open_sources, wanted = sum(sizes), {s: k % 3 + 1 for k, (s, _) in enumerate(rows)}, {}
    while open_sources:
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        full = [s for s in open_sources if share[s] > 3 * dict(rows)[s]]
        wanted |= {s: 3 * dict(rows)[s] for s in full} if full else share
        left -= sum(3 * dict(rows)[s] for s in full)
        open_sources = {s: w for s, w in open_sources.items() if full and s not in full}
    assert found == pytest.approx(wanted) and sum(found.values()) == pytest.approx(sum(sizes))


def test_token_files_keep_one_end_per_document(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    codec = bpe.Codec(bpe.read_vocabulary())
    for r in bpe.packed_documents(docs, bpe.read_vocabulary()).collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert codec.decode(ids) == texts[r.doc_id] and 50256 not in ids


def test_encoder_equals_library(docs, rows):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    odd = [t or "" for _, t, *_ in rows] + ["a" * 3000, "<|endoftext|>x", "  \n\n é\U0001F600 ²", "it's we'LL 12ab"]
    codec = bpe.Codec(bpe.read_vocabulary())
    for text, ids in zip(odd, codec.encode_batch(odd), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    found = {r.doc_id: r.ids for r in bpe.encoded_documents(docs, bpe.read_vocabulary()).collect()}
    assert found[0] == [] and found[3] == library.encode("one").ids


def test_fingerprints_locate_edits(spark):
    text = "\n".join(f"Line {k} holds {w}." for k, w in enumerate(WORDS))
    frame = spark.createDataFrame([(text, text.replace("seven", "eight"), None)], "a string, b string, c string")
    frame = frame.select("a", *[fingerprint(F.col(c)).alias(f"f{c}") for c in "abc"], fingerprint(F.col("a")).alias("same"))
    r = frame.select("fa", "fb", "same", likeness(F.col("fa"), F.col("fb")).alias("near"), likeness(F.col("fa"), F.col("fc")).alias("far"),
                     edited_passages(F.col("a"), F.col("fa"), F.col("fb")).alias("edits")).first()
    assert r.fa == r.same != r.fb
    assert 0.8 < r.near < 1 and r.far == 0
    assert "".join(r.edits).strip() == "Line 4 holds seven."


def test_maximal_segments_equal_brute_force():
    r = np.random.default_rng(3)
    for _ in range(200):
        scores = r.integers(-4, 5, 12).astype(float)

        def split(a, b, scores=scores):
            spans = [(scores[i:j].sum(), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            total, _, i, j = max(spans)
            return [*split(a, i), total, *split(j, b)]

        found = toxicity.maximal_segments(list(enumerate(scores)), drift=0.0)
        assert sum(s for *_, s in found) == sum(split(0, 12))


def test_toxic_words_are_learned(spark, none):
    # Made-up insults stand for toxic text.
    texts = [(k, made_text(k, 40) + (" grumblesnout " if k % 3 == 0 else " ") + made_text(k + 500, 20)) for k in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[k] == int(k % 3 == 0) for k in range(200, 300))
    assert toxicity.score_toxicity(none, model).count() == 0


def test_forward_recursion_sums_all_paths():
    totals = np.arange(1.0, language_model.CLASSES + 1)
    model = language_model.HiddenStates.initial(totals)
    seen = np.array([3, 2500, 7], np.int16)
    every = 0.0
    for path in itertools.product(range(language_model.STATES), repeat=3):
        p = model.start[path[0]] * model.emit[path[0], seen[0]]
        for t in (1, 2):
            p *= model.move[path[t - 1], path[t]] * model.emit[path[t], seen[t]]
        every += p
    assert np.isclose(model.forward([seen, seen[:1]])[0], np.log10(every))


def test_expected_counts_sum_all_paths():
    totals = np.arange(1.0, language_model.CLASSES + 1)
    model = language_model.HiddenStates.initial(totals)
    sequences = [np.array(c, np.int16) for c in ([3, 2500, 7], [7, 3], [9])]
    starts, moves, emits = np.zeros(language_model.STATES), np.zeros_like(model.move), np.zeros_like(model.emit)
    for seen in sequences:
        likelihood = 10 ** model.forward([seen])[0]
        for path in itertools.product(range(language_model.STATES), repeat=len(seen)):
            p = model.start[path[0]] * model.emit[path, seen].prod() * model.move[path[:-1], path[1:]].prod() / likelihood
            starts[path[0]] += p
            np.add.at(moves, (path[:-1], path[1:]), p)
            np.add.at(emits, (path, seen), p)
    for found, wanted in zip(model.expected(sequences), (starts, moves, emits), strict=True):
        assert np.allclose(found, wanted, atol=1e-5)


def test_every_training_round_counts_all_documents(spark):
    r = np.random.default_rng(3)
    texts = [r.integers(0, 40, 30).tolist() for _ in range(40)] + [[50] * 3000]
    totals = np.bincount(np.concatenate(texts), minlength=language_model.CLASSES) + 1e-3
    wanted = language_model.HiddenStates.initial(totals)
    classes = sorted((np.array(t, np.int16) for t in texts), key=len, reverse=True)
    for _ in range(language_model.ROUNDS):
        wanted = language_model.HiddenStates.from_counts(*wanted.expected(classes), totals)
    rows = spark.createDataFrame([(t,) for t in texts], "classes array<short>")
    found = language_model.train_states(rows, totals)
    assert np.allclose(found.emit, wanted.emit, atol=1e-3) and np.allclose(found.move, wanted.move, atol=1e-3)


def test_language_model_handles_odd_rows(docs, none):
    held = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    found = language_model.language_model_scores(held).collect()
    assert len(found) == docs.count()
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (0, 1, 2)} == {1}
    assert language_model.language_model_scores(none.withColumn("held_out", F.lit(False))).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, None, None), (4, "http://c\r\nd", ""), (None, "e", "é"), (5, "f", "y" * 200_000)]
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages * 2, "page_id long, url string, html string"), folder)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == 12 and not any(r.problem for r in found)
    assert sum(r.record_type == "response" for r in found) == 4
    assert {r.refers_to for r in found if r.page_id == 2} == {1}
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {"<p>x</p>", "", "é", "y" * 200_000}
    record = warc.record_bytes(1, "u", b"text", None, False, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record[:-1])["problem"] == "wrong record length"
    assert warc.parse_record(record.replace(b"text", b"tex_"))["problem"] == "wrong payload digest"
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_frames(zstandard.compress(record)[:-9]))


def test_token_counts_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("carepulse.llm.token_counts.BLOCK_TOKENS", 7)
    lengths = [3, 0, 20, 1, 0, 6, 9]
    ids = [x for n in lengths for x in [5] * n + [9]]
    for name, tokens in (("a", ids), ("b", [5, 5]), ("c", [])):
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    found = count_document_tokens(files, 9).orderBy("path", "position").collect()
    assert [r.n_tokens for r in found if r.path.endswith("a")] == lengths
    assert [(r.n_tokens, r.ended) for r in found if r.path.endswith("b")] == [(2, False)]
