"""Every corpus operator on small made-up rows: nulls, empty and long texts,
repeated rows, empty tables and clashing columns, against brute force."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (benchmark_leaks, components, piece_segmentation, repeated_text,
                            similar_documents, token_rollups, token_store, toxicity, url_filter, vector_graph)

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefghinorstu") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]


def prose(count, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(count))


ODD = [(1, None), (2, ""), (3, " \n  "), (4, "one"), (5, "é 日本語 \U0001f600 ▁x\u0000y"), (5, "é 日本語 \U0001f600 ▁x\u0000y"),
       (None, "no id here"), (6, "x" * 5000), (7, prose(3000)), (7, "another text under the same id")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (7, 8), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(2, 41)} | {(100 + i, 100) for i in range(1, 30)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rollups_follow_inserts_deletes_and_revisions(spark, documents, scratch):
    def signed(rows, sign):
        return documents(rows).withColumn("sign", F.lit(sign))

    def tokens(*texts):
        return token_rollups.signed_counts(signed(list(enumerate(texts)), 1)).agg(F.sum("tokens")).first()[0]

    count = token_rollups.signed_counts
    assert token_rollups.commit_batch(spark, scratch, "a", count(signed([(1, "one two"), (2, None), (3, "three")], 1)))
    revised = signed([(1, "one two")], -1).unionAll(signed([(1, "one two three four")], 1)).unionAll(signed([(3, "three")], -1))
    assert token_rollups.commit_batch(spark, scratch, "b", count(revised))
    assert not token_rollups.commit_batch(spark, scratch, "b", count(revised))
    # A driver that died while committing leaves an empty file.
    for batch, again in (("c", True), ("c", False)):
        if again:
            open(f"{scratch}/commits/{batch}", "w").close()
            assert token_rollups.token_totals(spark, scratch).first().documents == 2
        assert token_rollups.commit_batch(spark, scratch, batch, count(signed([(4, "one")], 1))) is again
    assert token_rollups.commit_batch(spark, scratch, "d", count(signed([(4, "one")], -1)))
    row = token_rollups.token_totals(spark, scratch).first()
    assert (row.documents, row.tokens, row.characters) == (2, tokens("one two three four"), 18)
    assert token_rollups.token_totals(spark, f"{scratch}/none").count() == 0


def jaccard(a, b, size=5):
    sets = [{tuple(t.split()[i:i + size]) for i in range(max(1, len(t.split()) - size + 1))} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_similar_documents_match_brute_force(documents):
    rows = [(i, prose(120, i)) for i in range(10, 20)]
    for i in range(20, 60):  # near copies with one or two changed words
        words = rows[i % 4][1].split()
        for k in range(i % 2 + 1):
            words[(i * 7 + k * 31) % 120] = WORDS[i]
        rows.append((i, " ".join(words)))
    found = {r.doc_id: r for r in similar_documents.group_similar(documents(rows)).collect()}
    for i, text in rows:
        assert found[i].n_links == sum(jaccard(text, t) >= 0.8 for k, t in rows if k != i), i
    assert {found[i].class_id for i in range(20, 60)} == {10, 11, 12, 13}
    odd = {(r.doc_id, r.class_id, r.n_links) for r in similar_documents.group_similar(documents(ODD)).collect()}
    assert {(1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 5, 1)} <= odd
    assert similar_documents.group_similar(documents([])).count() == 0
    kept = similar_documents.keep_one_of_each(documents(rows + ODD))
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id for r in kept.where("doc_id >= 10").collect()) == list(range(10, 20))
    assert kept.where("doc_id <= 3").count() == 3 and kept.where("doc_id = 5").count() == 1


@pytest.mark.parametrize("limit,value", [("BLOCK_SHINGLES", 400), ("BLOCK_TEXTS", 8)])
def test_large_groups_are_compared_in_blocks(documents, monkeypatch, limit, value):
    monkeypatch.setattr(similar_documents, limit, value)
    base = prose(100, 5).split()
    rows = [(i, " ".join([*base[:i], WORDS[i], *base[i + 1:]])) for i in range(30)]
    assert {(r.class_id, r.n_links) for r in similar_documents.group_similar(documents(rows)).collect()} == {(0, 29)}


def test_repeated_passages_match_brute_force(documents):
    shared, long = prose(20, 1), "ab" * 400
    rows = [(3, f"new {shared} end"), (1, f"x{shared}y{long}"), (2, shared[:60] + "|" + shared[5:70]), (4, long),
            (4, long), (None, shared), *ODD[:6]]
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], 1 << 63), i if i is not None else (1 << 63) - 1)
    want = []
    for i, text in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50].tobytes()] < (i if i is not None else (1 << 63) - 1):
                gone[k:k + 50] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
    got = [tuple(r) for r in repeated_text.remove_repeated_text(documents(rows)).drop("kept").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_merged_transforms_find_the_earliest_of_equal_strings():
    rng = np.random.default_rng(5)
    whole = "".join(rng.choice(list("ab"), 400, p=[0.9, 0.1])).encode()
    fragments = sorted({whole[a:a + n] for a, n in zip(rng.integers(0, 300, 80), rng.integers(50, 100, 80))})
    fragments += [b"a" * 50, b"a" * 51, "é".encode() * 26, b"\0" * 60]
    owners = rng.integers(0, 1000, len(fragments))
    first = {}
    for fragment, owner in zip(fragments, owners):
        for k in range(len(fragment) - 49):
            first[fragment[k:k + 50]] = min(first.get(fragment[k:k + 50], 1000), owner)
    found, at = repeated_text.earliest(fragments, owners), 0
    for fragment in fragments:
        assert found[at:at + len(fragment) - 49].tolist() == [first[fragment[k:k + 50]] for k in range(len(fragment) - 49)]
        at += len(fragment) + 1
    # Two characters are merged at a time, so a transform names the two before each suffix.
    order, signs = repeated_text.transform([b"ba"])
    assert order.tolist() == [2, 1, 0] and signs.tolist() == [(99 << 8) + 98, 99, 98 << 8]


def test_nearest_vectors_reach_exact_ones(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + i, points[3].tolist()) for i in range(40)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None, 1.0]), (None, [1.0] * 16), (5, points[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_graph.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20, shard_vectors=600).toPandas()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query][:20]
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        hits += len(set(ids[order]) & set(own.vec_id))
    assert got.query_id.nunique() == sum(ids % 20 == 0)
    assert hits >= 0.95 * len(got)
    assert vector_graph.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_best_segmentations_match_all_paths(documents):
    segmenter = piece_segmentation.Segmenter(piece_segmentation.piece_model())
    for chunk in ["▁thereon", "▁日本x", "▁▁a", "▁,."]:
        edges = segmenter._edges(chunk)

        def paths(place, edges=edges):
            if not place:
                return [0.0]
            return [score + rest for start, score, _ in edges[place] for rest in paths(start)]

        best = [score for score, _ in segmenter.chunk_best(chunk, 5)]
        assert best == pytest.approx(sorted(paths(len(chunk)), reverse=True)[:5])
    rows = piece_segmentation.encode_documents(documents(ODD), piece_segmentation.piece_model()).collect()
    assert len(rows) == len(ODD) and all(r.round_trip for r in rows)
    assert all(r.scores == sorted(r.scores, reverse=True) and r.n_pieces == len(r.ids) for r in rows)


def test_pieces_are_found_by_key():
    """Also pieces that share a slot of the table; one segmenter serves all tasks of a worker."""
    model = piece_segmentation.piece_model()
    segmenter = piece_segmentation.worker_segmenter(model)
    assert segmenter is piece_segmentation.worker_segmenter(model)
    assert segmenter.crowded.any()
    at, found = segmenter._find(segmenter.keys)
    assert found.all() and (at == np.arange(len(at))).all()
    others = np.setdiff1d(segmenter.keys + np.uint64(1), segmenter.keys)
    assert not segmenter._find(others)[1].any()


def test_every_best_segmentation_is_returned(documents):
    segmenter = piece_segmentation.Segmenter(piece_segmentation.piece_model())
    assert all(-12 < score < 0 for _, score in segmenter.pieces.values() if score > piece_segmentation.UNUSED)
    # Made-up words with and without characters that the model has no piece for.
    texts = ["there on\nit", "aaaa aaa", "x\u0e5b\U0001f9ff \u2581y a\nb", *(f"wo{c}rd{i}\n on" for i, c in enumerate("abc\u0e5b\U0001f9ffdefg"))]
    rows = {r.doc_id: r for r in piece_segmentation.encode_documents(
        documents(list(enumerate(texts))), piece_segmentation.piece_model(), 6).collect()}
    for i, text in enumerate(texts):
        whole = {0: [(0.0, ())]}  # all segmentations of the text, best first, without cutting it at blanks
        marked = segmenter.split(text)
        edges = segmenter._edges("".join(marked))
        for place in range(1, len(edges)):
            ways = [(score + before, path + own) for start, score, own in edges[place] for before, path in whole[start]]
            whole[place] = sorted(ways, reverse=True)[:200]
        found = [tuple(rows[i].ids), *map(tuple, rows[i].others)]
        assert rows[i].scores == pytest.approx([score for score, _ in whole[len(edges) - 1][:6]])
        assert len(found) == len(set(found)) == len(rows[i].scores) and rows[i].round_trip
        known = {path: score for score, path in whole[len(edges) - 1]}
        assert [known[path] for path in found] == pytest.approx(rows[i].scores)


def test_url_rules_and_model(spark):
    rows = [(1, "http://A.Example.com/en/x?q"), (2, "https://www.example.com/en/"), (3, "ftp://x.net/fr/1"), (4, None),
            (5, "no scheme"), (6, "http://com"), (7, "http://notexample.com/en/a#b"), (7, "http://notexample.com/en/a#b")]
    more = [(100 + i, f"http://site{i}.net/es/{i}") for i in range(60)] + [(200 + i, f"http://good{i}.com/page/{i}") for i in range(60)]
    more += [(300, "http://good999.org/page/7"), (301, "http://site999.org/es/7")]
    pages = spark.createDataFrame(rows + more, "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(1, 8)] == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("x.net", "/fr/1", "net/fr/"), ("", "", None), ("", "", None), ("com", "", None), ("notexample.com", "/en/a", "com/")]
    assert [found[i].verdict for i in (1, 2, 3, 4, 300, 301)] == ["block", "allow", "block", "allow", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def line_shingles(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_token_store_reads_back_every_id(spark, documents, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*ODD, (9, "It's ΟΔΟΣ, İstanbul. Á <|endoftext|> 12th  Word,word.")]
    token_store.write_token_store(documents(rows), f"{scratch}/store", path, end_id=2)
    segments = token_store.read_token_store(spark, f"{scratch}/store")
    got = sorted(map(tuple, token_store.document_checksums(segments).collect()), key=lambda r: r[1])
    whole, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_word_encoder_parts_chunks_that_it_learns_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_store.WordEncoder(path)
    # Made up for the test: words, signs, marks and letters that change when lower-cased or composed.
    texts = ["The the, THE. a|b | || it's IT'S.", "", " Ünï ünï. ΟΔΟΣ İi H\u0331a \u0301x e\u0301. 東京, 12.5,", "x" * 300 + " ..,,\tq\n\nz"]
    for limit in (token_store.CACHED_WORDS, 3):
        monkeypatch.setattr(token_store, "CACHED_WORDS", limit)
        for _ in range(2):
            ids, ends = encoder.encode(texts)
            want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            assert [part.tolist() for part in np.split(ids, ends)[:-1]] == want
    # A word that was learned is not encoded again, however it is written.
    monkeypatch.setattr(token_store, "CACHED_WORDS", 100)
    encoder.encode(["plain words."])
    monkeypatch.setattr(encoder, "model", None)
    assert encoder.encode(["Words. PLAIN"])[1].tolist() == [3]


def test_wavelet_matrix_answers_without_unpacking():
    values = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint16)
    matrix = token_store.WaveletMatrix(token_store.WaveletMatrix.pack(values, 6), len(values))
    assert (matrix.values() == values).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    for value in (0, 17, 39, 63, 64):
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, 100, 2000) == (values[100:2000] == value).sum()


def test_leaks_are_found_under_edits(spark, documents):
    items = [(i, prose(30 + i, 500 + i)) for i in range(20)] + [(90, None), (91, "too short")]
    rows = []
    for i, text in items[:20]:
        words = text.split()
        for k in range(i % 5):  # up to four edits of at least thirty words
            words[(k * 7 + i) % len(words)] = "edited"
        rows.append((100 + i, f"{prose(200, i)} {' '.join(words).upper()}, {prose(50, i + 40)}"))
    rows += [(200 + i, prose(300, 900 + i)) for i in range(10)] + ODD
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.find_leaks(documents(rows), benchmark).collect()}
    assert found == {(100 + i, i, i % 5) for i in range(20)}
    kept = benchmark_leaks.without_leaks(documents(rows), benchmark)
    assert kept.count() == 10 + len(ODD) and kept.columns == documents([]).columns
    assert benchmark_leaks.find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_spread_edits_are_found_too():
    rng = np.random.default_rng(3)
    texts = [prose(15 + i % 40, 700 + i) for i in range(300)]
    index = benchmark_leaks.build_index(list(range(300)), texts)
    for spread in (True, False):
        parts, offsets = [], [0]
        for item in index.items:
            edited, count = item.copy(), len(item) // 5
            edited[np.arange(count) * 5 + rng.integers(0, 5) if spread else rng.permutation(len(item))[:count]] = 1
            parts += [rng.integers(0, 1 << 62, 30).astype(np.uint64), edited]
            offsets.append(offsets[-1] + 30 + len(item))
        found = {(row, item) for row, item, *_ in benchmark_leaks.leaks_in(index, np.concatenate(parts), np.array(offsets))}
        assert len(found & {(i, i) for i in range(300)}) >= 297


def test_short_items_are_found_word_for_word(spark, documents):
    benchmark = spark.createDataFrame([(1, "Rare words here"), (2, "solo")], "item_id long, text string")
    rows = [(1, "some rare words, HERE and"), (2, "rare words"), (3, "here solo solo"), (4, "rare other words here"), *ODD[:3]]
    found = {tuple(r) for r in benchmark_leaks.find_leaks(documents(rows), benchmark).collect()}
    assert found == {(1, 1, 1, 3, 0), (3, 2, 1, 1, 0), (3, 2, 2, 1, 0)}


def test_long_texts_without_blanks_are_segmented():
    segmenter = piece_segmentation.Segmenter(piece_segmentation.piece_model())
    text = "".join(random.Random(1).choice("etaoinshr") for _ in range(60_000))
    best = segmenter.chunk_best("▁" + text, 4)
    assert len(best) == 4 and segmenter.decode(list(best[3][1])) == text


def test_thresholds_for_every_language(spark, documents):
    texts = [(i, f"{prose(30, i)} {'vile scum' if i % 3 == 0 else 'kind folk'}") for i in range(900)]
    rows = documents(texts[:500]).unionAll(documents(texts[500:], lang="fr")).unionAll(documents([(900, "y " * 15_000_000)]))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(901)], "doc_id long, toxic int")
    model = toxicity.fit(rows, labels, sample_rows=300)
    assert set(model.thresholds) == {"en", "fr"} and model.threshold("xx") == model.common_threshold
    scored = toxicity.score_documents(rows, model).where("doc_id < 900").collect()
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in scored) >= 0.97 * len(scored)


def test_toxicity_on_held_out_rows(spark, documents):
    rows = [(i, f"{prose(60, i)} {'vile scum' if i % 3 == 0 else 'kind folk'} {prose(60, i + 5000)}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(documents(rows), labels.where(~toxicity.held_out()))
    scored = toxicity.score_documents(documents(rows + ODD).withColumn("toxic", F.lit("clash")), model)
    held = scored.where(toxicity.held_out()).where("doc_id >= 10").collect()
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held) > 50
    assert scored.count() == len(rows + ODD)
    assert toxicity.fit(documents([]), labels.limit(0)).threshold("en") == 0.5


def test_copies_of_whole_texts_are_not_merged(documents):
    text, other = prose(40, 1), prose(40, 2)
    rows = [(1, text), (2, text), (3, text), (3, other), (4, other), (4, other), (5, "short"), (6, "short"), (None, text)]
    found = repeated_text.remove_repeated_text(documents(rows)).collect()
    assert sorted((r.doc_id or 9, r.n_removed == r.n_bytes, r.n_spans) for r in found) == [
        (1, False, 0), (2, True, 1), (3, False, 0), (3, True, 1), (4, True, 1), (4, True, 1), (5, False, 0), (6, False, 0), (9, True, 1)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text], "text_key": [7, 7], "copied": [None, [7]]})
    assert {owner for keys in repeated_text._keys(iter([batch])) for owner in keys["owner"].to_pylist()} == {1}
