"""Chunked encoding against the tokenizer library on texts made up for the tests."""

import base64
import hashlib
import os
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken

from carepulse.llm import chunked_bpe


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], chunked_bpe.RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=chunked_bpe.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    r = np.random.default_rng(4)
    parts = [" ", "  ", "\n", "\t \n", "a", "Word", "'s", "'", "'LL", "12", "½", "été", "한국", "!?", " ", "\U0001F600", "\x1c", "̀", "<|endoftext|>"]
    mixed = ["".join(parts[i] for i in r.integers(0, len(parts), n)) for n in r.integers(1, 200, 60)]
    return [None, "", " ", *mixed, "a" * 5000, " " * 3000 + "x", "ab " * 4000, "word " * 50 + "z" * 400 + " end" * 50]


def test_pre_tokens_of_every_character(library):
    # The libraries follow different Unicode versions, so characters that Python doesn't know yet are left out.
    every = "".join(chr(c) + "a " for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Cs"))
    ids_of = chunked_bpe.tables_for(chunked_bpe.read_ranks())[0]
    for i in range(0, len(every), 300_000):
        text = every[i:i + 300_000]
        found = b"".join(ids_of[p] for p in chunked_bpe.PRE_TOKEN.findall(text))
        assert np.frombuffer(found, "<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize(("chunk", "overlap"), [(50, 20), (chunked_bpe.CHUNK_CHARS, chunked_bpe.OVERLAP_CHARS)])
def test_digests_equal_library(spark, library, chunk, overlap):
    rows = [(k, t, "clash") for k, t in enumerate(odd_texts())]
    docs = spark.createDataFrame([*rows, rows[5], (None, "null id", "clash")], "doc_id long, text string, chunk string")
    found = chunked_bpe.chunked_token_digests(docs, chunked_bpe.read_ranks(), chunk, overlap).collect()

    def wanted(doc_id, text):
        ids = library.encode_ordinary(text or "")
        return (str(doc_id), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(wanted(r.doc_id, r.text) for r in docs.collect())


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert chunked_bpe.chunked_token_digests(none, chunked_bpe.read_ranks()).count() == 0
