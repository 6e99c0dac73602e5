"""Corpus operators on text, against brute force over small rows made up here."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattgrid.llm import decontaminate, ngram_join, packing, ppm, propagation, repeats, token_files, tokenize
from wattgrid.llm.tokenize import PieceCache

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa", "no", "vi") for b in ("n", "s", "ra", "del", "to", "qui", "ber", "x")]
BPE = ("word_bpe_49k.json", "byte_bpe_50k.json")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, short, blank, null and long texts."""
    base, shared = prose(1, 120), prose(2, 60)
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "TWO  words", "a b c d", "a b c d e"]
    for i in range(30):
        near = list(base)
        for k in random.Random(i).sample(range(120), i % 4):
            near[k] = f"new{i}"
        out.append(" ".join(near))
    for i in range(20):
        out.append(" ".join([*prose(100 + i, 40 + i), *shared, *prose(200 + i, 30)]))
    return [*out, " ".join(prose(3, 30_000)), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column whose name the operators use themselves.
    rows = [(i, t, None if i % 3 else "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component long").repartition(3)


@pytest.mark.parametrize(("n", "similarity"), [(4, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_similar_documents_equal_brute_force(docs, texts, n, similarity):
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs, n, similarity).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_passages_are_cut_once(docs, texts):
    spans = repeats.repeated_passages(docs, 50)
    found = {(r["doc_id"], k) for r in spans.collect() for k in range(r["start"], r["stop"])}
    seen, want = {}, set()
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) != i:
                want |= {(i, x) for x in range(k, k + 50)}
    assert {d for d, _ in found} == {d for d, _ in want}
    assert found <= want
    assert len(found) >= 0.98 * len(want)
    left = {r["doc_id"]: words(r["text"]) for r in repeats.cut_passages(docs, spans).collect()}
    shared = prose(2, 60)
    holding = [i for i, w in left.items() if any(w[k : k + 60] == shared for k in range(len(w) - 59))]
    assert holding == [39]
    assert left[3] == ["one"] and len(left) == len(texts)


@pytest.mark.parametrize("places", [1, 100, 10_000])
def test_every_repeated_passage_is_found(spark, monkeypatch, places):
    """Overlapping quotes of one source, a notice in hundreds of texts, repeats within a text and one word over and over."""
    monkeypatch.setattr(repeats, "PLACES", places)
    source, notice, around = prose(20, 110), prose(21, 30), prose(22, 30)
    texts = [source[:90], source, source[50:]]
    texts += [[*prose(1000 + i, 25), *notice, *prose(2000 + i, 25)] for i in range(300)]
    texts += [[*around, *notice, *prose(23 + i, 40)] for i in range(2)]
    texts += [[*prose(30, 55), "between", *prose(30, 55)], ["same"] * 2000, prose(31, 49)]
    for i in range(40):
        start = random.Random(i).randrange(60)
        texts.append([*prose(3000 + i, i), *source[start : start + 50 + i % 9]])
    first, want = {}, {}
    for i, w in enumerate(texts):
        for k in range(len(w) - 49):
            earliest = first.setdefault(tuple(w[k : k + 50]), (i, k))
            if earliest == (i, k):
                continue
            start, (stop, doc) = next(((s, x) for (d, s), x in want.items() if d == i and x[0] >= k), (k, (k, i)))
            want[i, start] = (k + 50, min(doc, earliest[0]))
    assert {d for d, _ in want} >= {1, 2, 304, 305, 306}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string").repartition(3)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that equal windows lie in several partitions
    got = repeats.repeated_passages(docs, 50).collect()
    spark.conf.unset(coalesce)
    assert {(r["doc_id"], r["start"]): (r["stop"], r["first_doc_id"]) for r in got} == want
    assert len(got) == len(want)


def test_contaminated_finds_changed_passages(spark):
    item = prose(7, 30)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join([*prose(8, 50), *item, *prose(9, 9)])), (2, " ".join(changed)), (3, " ".join(prose(10, 300))), (4, None), (5, ""), (6, " ".join(item[:12]))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "of the"), (1, " ".join(item))], "item_id long, text string")
    got = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (2, 1)}
    assert next((r["start"], r["stop"], r["matching"]) for r in got if r["doc_id"] == 1) == (50, 80, 30)


def test_one_word_over_and_over_has_one_row_per_pair(spark):
    docs = spark.createDataFrame([(1, "same " * 8000), (2, "same " * 12), (3, "other " * 50)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "same " * 20), (2, "same " * 9)], "item_id long, text string")
    got = {tuple(r) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(1, 1, 0, 8000, 20), (1, 2, 0, 8000, 9), (2, 2, 0, 12, 9)}


def test_every_window_with_two_changed_words_meets_a_mask():
    w = decontaminate.WINDOW
    for a in range(w):
        for b in range(w):
            same = set(range(w)) - {a, b}
            assert any(all(at + m in same for m in mask) for mask in decontaminate.MASKS for at in range(w - mask[-1]))


@pytest.mark.parametrize("n", range(5, 13))
def test_every_similar_short_item_meets_a_mask(n):
    for changed in itertools.combinations(range(n), n // 5):
        same = set(range(n)) - set(changed)
        assert any(all(at + m in same for m in mask) for mask in decontaminate.SHORT_MASKS for at in range(n - mask[-1]))


def test_contaminated_finds_changed_short_items(spark):
    items = {n: prose(400 + n, n) for n in range(4, 13)}
    docs, want = [], set()
    for n, item in items.items():
        for k, changed in enumerate(itertools.combinations(range(n), n // 5)):
            docs.append((100 * n + k, " ".join([*prose(n, 9), *("other" if i in changed else w for i, w in enumerate(item)), *prose(k, 9)])))
            want |= {(100 * n + k, n)} if n > 4 else set()
    tables = (spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", [(n, " ".join(w)) for n, w in items.items()])))
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(*tables).collect()} == want


@pytest.mark.parametrize("name", BPE)
def test_piece_cache_equals_the_tokenizer(name, texts, monkeypatch):
    rng = random.Random(4)
    odd = ["".join(rng.choice(" \n\ta'séΣ1.!,\u00a0\u2003\u3000€Ab\r") for _ in range(rng.randint(0, 30))) for _ in range(6000)]
    odd += [None, "<|endoftext|> a", "word<|endoftext|>.", "x" * 3000, "\n", " ", ""]
    cache = PieceCache(tokenizer(name))
    asked = [*texts, *odd]
    want = [[*cache.tokenizer.encode(t or "", add_special_tokens=False).ids, 9] for t in asked]
    for cached, size in ((250_000, 1 << 20), (500, 3000), (250_000, 1)):
        monkeypatch.setattr(tokenize, "CACHED", cached)
        monkeypatch.setattr(tokenize, "PIECE_BYTES", size)
        ids, starts = cache.encode(pa.array(asked, pa.string()), 9)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
        cache = PieceCache(tokenizer(name))
    assert [x.tolist() for x in cache.encode(pa.array([], pa.string()), 9)] == [[], [0]]


def test_token_table_round_trip(spark, docs, texts, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "tokens"), tokenizer(BPE[0]), end_id=2)
    encoder = Tokenizer.from_file(tokenizer(BPE[0]))
    at = 0
    rows = {r["doc_id"]: r for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids"]) == (at, len(ids), ids)
        at += len(ids)
    some = token_files.read_tokens(spark, str(tmp_path / "tokens"), first_doc=5, last_doc=7).collect()
    assert {r["doc_id"]: r["start"] for r in some} == {i: rows[i]["start"] for i in (5, 6, 7)}


def test_packed_pieces_cover_every_document_without_gaps(docs, texts):
    encoder = Tokenizer.from_file(tokenizer(BPE[1]))
    pieces = sorted(packing.pack(docs, tokenizer(BPE[1]), length=128).collect(), key=lambda r: (r["doc_id"], r["start"]))
    joined: dict[int, list[int]] = {}
    for r in pieces:
        assert r["start"] == len(joined.setdefault(r["doc_id"], []))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        joined[r["doc_id"]] += r["ids"]
    assert joined == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_place = sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"]))
    assert [128 * r["sequence_id"] + r["offset"] for r in by_place] == list(np.cumsum([0] + [r["length"] for r in by_place[:-1]]))


def test_language_is_told_from_bytes(spark):
    # Made-up languages with letters of their own.
    kinds = {"aa": "abcde", "bb": "bcdfé", "cc": "xyzßa"}
    rng = random.Random(5)
    rows = []
    for i in range(240):
        lang = list(kinds)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(kinds[lang], k=4)) for _ in range(25)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = ppm.fit(table.where("doc_id < 180"), per_language=40)
    asked = table.where("doc_id >= 180").unionAll(spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 !", None)], table.schema))
    got = {r["doc_id"]: r for r in ppm.predict(asked, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[180:])
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert ppm.predict(table, ppm.fit(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_long_texts_are_judged_in_pieces(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc dé\n", k=k)) for k in (0, 1, 2, 3, 4, 5, 900, 1, 1, 2, 50, 0, 3000)]
    model = ppm.fit(spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    whole = model.code_lengths(pa.array(texts))
    for size in (1, 2, 5, 64):
        monkeypatch.setattr(ppm, "PIECE", size)
        assert np.allclose(model.code_lengths(pa.array(texts)), whole)
    single = np.concatenate([model.code_lengths(pa.array([t])) for t in texts])
    assert np.allclose(single, whole)


def test_frozen_costs_are_probabilities(spark):
    table = spark.createDataFrame([(1, "abracadabra abra", "x"), (2, "cadabra", "y")], "doc_id long, text string, lang string")
    model = ppm.fit(table)
    after = model.bits.reshape(-1, int(model.symbol.max()) + 1, 2)
    # Bytes never seen share one entry; there are as many of them as bytes without a symbol of their own.
    unseen = int((model.symbol == model.symbol.max()).sum())
    share = np.exp2(-after.astype(float))
    assert (share[:, :-1].sum(axis=1) + unseen * share[:, -1] <= 1 + 1e-5).all()


def test_shards_are_even_and_keep_groups_together(spark):
    rows = [(i, f"text {i % 40}" if i < 80 else "hot" if i < 170 else None if i == 170 else f"own {i}") for i in range(251)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = propagation.equal_text_links(docs)
    got = {r["id"]: (r["shard"], r["slot"]) for r in propagation.balanced_shards(docs.selectExpr("doc_id AS id"), links, 5).collect()}
    sizes = [sorted(slot for shard, slot in got.values() if shard == s) for s in range(5)]
    assert sorted(map(len, sizes)) == [50, 50, 50, 50, 51]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    hot = [got[i][0] for i in range(80, 170)]  # too many for one shard, so they take most of one and the free places of others
    assert max(hot.count(s) for s in range(5)) >= 30
    assert sum(got[i][0] != got[i + 40][0] for i in range(40)) <= 3


@pytest.mark.parametrize("operator", [ngram_join.similar_documents, repeats.repeated_passages, lambda d: packing.pack(d, tokenizer(BPE[1])), lambda d: decontaminate.contaminated(d, d.selectExpr("doc_id AS item_id", "text"))])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0
