"""Vectors, archives, URL lists and the whole pipeline, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from wattgrid.llm import cap_join, captures, url_lists
from wattgrid.llm.components import components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, None)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 32)) * 0.15, base[:5], base[:5] * 3])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] + [1.0] * 31), (904, []), (905, [1.0] * 8), (906, [float("inf")] * 32)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(10):
        group = np.array([group[near[i]].min() for i in range(len(x))])
    got = {r["vec_id"]: r for r in cap_join.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == list(near.sum(axis=1) - 1)
    assert [got[i]["component_id"] for i in range(len(x))] == list(group)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(i, f"https://www.site{i % 7}.example.org/a/{i}?q=1#f", f"<html>{i}" * 30) for i in range(60)]
    rows += [(70, "http://b.example/x", long), (61, "http://b.example/y", long), (71, None, long), (72, None, None), (73, "http://b.example/x", ""), (74, "not a url\nat all", "tiny"), (75, "http://b.example/x", "tiny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"file://{tmp_path}/archive"
    captures.write_captures(pages.repartition(4), path)
    got = {r["page_id"]: r for r in captures.lookup(spark, path, pages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        r = got[page]
        refers = 61 if html == long and page != 61 else None
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(payload), hashlib.sha256(payload).hexdigest(), refers)
        assert r["payload"] == (payload if refers is None else None)
        assert r["record_type"] == ("response" if refers is None else "revisit")
    one = captures.lookup(spark, path, spark.createDataFrame([("http://B.example:80/x",), ("http://gone.example/",)], "url string"))
    assert {r["page_id"] for r in one.collect()} == {70, 73, 75}


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    entries = [("bad.example", "spam", day(10), True), ("bad.example", "spam", day(12), True), ("bad.example", "spam", day(20), False), ("bad.example", "spam", day(30), True),
               ("ok.example/ads", "ads", day(0), True), (None, "ads", day(0), True), ("x.example", "ads", None, True), ("b.example", "a", day(5), True), ("b.example", "a", day(5), False)]
    asked = [(1, "http://www.BAD.example/x", day(9)), (2, "http://www.bad.example/x", day(10)), (3, "bad.example", day(19)), (4, "http://bad.example:8080", day(20)), (5, "http://bad.example/", day(31)),
             (6, "http://ok.example/ads/1.html?x=/", day(1)), (7, "http://ok.example/adsense", day(1)), (8, None, day(1)), (9, "http://bad.example/", None), (10, "", day(11)), (11, "http://b.example/", day(6))]
    got = url_lists.judge(
        spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, list_name string, changed_at timestamp, listed boolean"),
    ).collect()
    assert {r["page_id"] for r in got if r["blocked"]} == {2, 3, 5, 6}
    assert len(got) == len(asked)


def test_url_entries_equal_a_plain_search(spark):
    random.seed(9)
    hosts, folders = ["a.example", "B.a.example", "c.Example"], ["Ads", "ads", "x", "X"]

    def place(most: int) -> str:
        return "/".join([random.choice(hosts), *random.choices(folders, k=random.randint(0, most))])

    entries = [(place(2), "list", dt.datetime(2024, 1, random.randint(1, 28)), random.random() < 0.6) for _ in range(60)]
    asked = [(i, f"http://{place(3)}", dt.datetime(2024, 1, random.randint(1, 28))) for i in range(300)]

    def key(pattern: str) -> str:
        host, slash, path = pattern.partition("/")
        return host.lower() + slash + path

    def active(pattern: str, time: dt.datetime) -> bool:
        states = [(when, not listed, listed) for p, _, when, listed in entries if key(p) == pattern and when <= time]
        return bool(states) and max(states)[2]

    def blocked(url: str, time: dt.datetime) -> bool:
        whole = key(url.removeprefix("http://"))
        return any(active(p, time) and (f"{whole}/".startswith(f"{p}/") or ("/" not in p and whole.split("/")[0].endswith(f".{p}"))) for p in {key(e[0]) for e in entries})

    got = url_lists.judge(
        spark.createDataFrame(asked, "page_id long, url string, fetched_at timestamp_ntz"),
        spark.createDataFrame(entries, "pattern string, list_name string, changed_at timestamp_ntz, listed boolean"),
    )
    assert {r["page_id"]: r["blocked"] for r in got.collect()} == {i: blocked(u, w) for i, u, w in asked}


def test_pipeline_keeps_unlabelled_texts_and_all_columns(spark):
    import corpus_pipeline

    rows = [(i, text, None, -5, "mine") for i, text in enumerate(["One text of words.", "Another of them, quite unlike.", "123", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, _letters string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == rows[:2]
    labelled = docs.withColumn("lang", F.lit("en"))
    kept = corpus_pipeline.known_language(spark, labelled, "")
    assert [(r["score"], r["_letters"]) for r in kept.collect()] == [(-5, "mine")] * 2
    # Labels on empty texts teach nothing.
    empty = docs.withColumn("lang", F.when(F.coalesce("text", F.lit("")) == "", "en"))
    assert corpus_pipeline.known_language(spark, empty, "").count() == 2


def test_pipeline_keeps_clean_documents(spark, data):
    import corpus_pipeline

    source = f"{data}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        assert kept.count() >= 0.8 * docs.count()
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert pieces.select("doc_id").distinct().count() == docs.count()
