"""The filter audit against plain Python on documents made up for the tests."""

from itertools import permutations

import numpy as np
import pytest

from carepulse.llm.filter_audit import FILTERS, audit_filters
from carepulse.llm.text_tries import TextTrie


def made_documents():
    r = np.random.default_rng(2)
    start = "shared start " * 40
    texts = [None, "", " ", "short", "A B C D", "50% off | now", *[" ".join(f"w{i}" for i in r.integers(0, 90, n)) for n in r.integers(30, 90, 30)]]
    texts += [start + f"end {k}" for k in range(12)] + [start + "end 1x", start, "w" * 70_000, "w" * 70_000 + "x"]
    ids = r.permutation(200)
    picks = r.integers(0, len(texts), 200)
    rows = [(int(i), texts[p], f"s{p % 3}" if i % 5 else None, "clash") for i, p in zip(ids, picks, strict=True)]
    return [*rows, rows[3], rows[3], (None, "short", "s1", "clash"), (None, "short", "s1", "clash")]


def fails(text, doc_id, rows):
    words = (text or "").encode().split()
    text = text or ""
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}


@pytest.mark.parametrize("limit", [1 << 10, 32 << 20])
def test_audit_equals_brute_force(spark, limit):
    rows = made_documents()
    labels = [(k, k % 2, int(k % 7 == 0)) for k in range(0, 150)] + [(4, 1, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(5)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), limit).collect()
    good = {i for i, q, _ in labels if i is not None and q == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    known = [(source or "", doc_id, {f for f, bad in fails(text, doc_id, rows).items() if bad}) for doc_id, text, source, _ in rows]
    wanted = {}
    for part in {p for p, *_ in known}:
        shapley = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = [(i, f) for p, i, f in known if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(removed)
                wanted[part, "".join(order), step] = [len(left), len(removed), sum(name in f for _, f in gone),
                                                      sum(p == part and f == {name} for p, _, f in known),
                                                      sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
                gone += removed
        for (p, order, step), values in wanted.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == wanted


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_keeps_smallest_ids():
    r = np.random.default_rng(1)
    texts = ["".join("ab"[i] for i in r.integers(0, 2, n)).encode() for n in r.integers(0, 9, 500)]
    trie, low = TextTrie(), {}
    ends = [trie.insert(t, i) for i, t in zip(r.permutation(500).tolist(), texts, strict=True) if low.setdefault(t, []).append(i) is None]
    assert [node.low for node in ends] == [min(low[t]) for t in texts]
