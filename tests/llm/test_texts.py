"""Rearranging, encoding and searching documents, on small made-up rows against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import fill_in_middle, ranked_search, speculative_bpe

ODD = [(1, None), (2, ""), (3, " \n  "), (4, "one <S> two"), (5, "é 日本語 \U0001f600 y"), (5, "é 日本語 \U0001f600 y"),
       (None, "no id here, none"), (6, "x" * 70_000), (7, "ñandú Größe, it's 12th <|endoftext|>b ΟΔΟΣ.\x1c\x07")]


@pytest.mark.parametrize("share", [0.0, 0.001, 0.5, 0.97, 1.0])
@pytest.mark.parametrize("length", [0, 9, 65_536, 150_001])
def test_boundary_set_finds_every_member(share, length):
    rng = np.random.default_rng(length)
    mask = rng.random(length) < share
    members, places = np.flatnonzero(mask), rng.integers(0, length + 1, 200)
    found = fill_in_middle.BoundarySet(mask)
    assert (found.rank(places) == np.searchsorted(members, places)).all()
    assert (found.select(np.arange(len(members))) == members).all()
    assert found.select(np.array([len(members)])) == length


def rearranged(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    if h[3] % 100 < 20:
        return "spm", low, high - low, suffix + prefix + middle
    return "psm", low, high - low, prefix + suffix + middle


def test_rearranged_texts_and_back(documents):
    rng = random.Random(3)
    rows = ODD + [(i, "".join(rng.choice("ab<PS>M é日\U0001f600") for _ in range(i % 40))) for i in range(10, 400)]
    table = documents(rows).withColumn("form", F.lit("clash"))
    found = fill_in_middle.fill_in_middle(table).withColumn("restored", fill_in_middle.restored_text()).collect()
    want = [(i, len(t or ""), *rearranged(i, t or ""), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(documents([])).count() == 0


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_library(documents):
    from tokenizers import Tokenizer
    library, rng = Tokenizer.from_file(tokenizer_file()), random.Random(5)
    letters = "aaabbeeilnorstthhwwy'.,-!12ÉéßñΣσ日́\x85\x1d \n"
    rows = ODD + [(i, "".join(rng.choice(letters) for _ in range(rng.randint(1, 50)))) for i in range(10, 3000)]
    rows += [(4000, "".join(rng.choice("etaoinshr") for _ in range(5000))), (4001, "the " * 3000)]
    found = speculative_bpe.encode_and_decode(documents(rows).withColumn("ids", F.lit("clash")), tokenizer_file())
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), bytearray(np.array(ids, "<u4").tobytes()), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert speculative_bpe.encode_and_decode(documents([]), tokenizer_file()).count() == 0


def test_forgotten_chunks_are_encoded_again(monkeypatch):
    monkeypatch.setattr(speculative_bpe, "KEPT_BYTES", 300)
    model = speculative_bpe.SpeculativeEncoder(tokenizer_file())
    texts = [f"some words {i} and unheardof{'q' * i}" for i in range(80)]
    assert [model.encode([t])[0] for t in texts] == model.encode(texts)
    assert len(model.known) < 300


def terms(text):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def ranking(rows, items, k):
    counted = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    total, words = len(counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            m, score = 10 + 90 * sum(own.values()) * total // words, 0
            for term in set(terms(text)) & own.keys():
                held = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1)))
                score += weight * (10 ** 9 * own[term] // (1000 * own[term] + 8 * m))
            scores.append((-score, doc_id is None, doc_id))
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("entries,block", [(2_000_000, 1 << 22), (40, 60)])
def test_search_matches_scores_of_all_documents(spark, documents, monkeypatch, entries, block):
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    rng = random.Random(8)
    some = [f"W{int(rng.paretovariate(0.6)) % 90}É" for _ in range(4000)]
    rows = ODD + [(i, " ".join(rng.choice(some) for _ in range(rng.randint(1, 60)))) for i in range(10, 150)]
    rows += [(200 + i, rows[20][1]) for i in range(15)]  # equal texts tie
    items = [(1, rows[20][1]), (2, "w1É W2É, w3É none"), (3, None), (4, "!!"), (5, "one two 日本語"), (5, "one two 日本語")]
    found = ranked_search.search_documents(documents(rows).withColumn("score", F.lit("clash")),
                                           spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect()), key=str) == ranking(rows, items, 10)


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranked_search.search_documents(documents([]), items).count() == 0
    assert ranked_search.search_documents(documents(ODD), items.limit(0)).count() == 0
