"""Fill-in-the-middle texts, personal data and spelling variants, against plain versions of the same rules.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from wattgrid.llm import common, fill_in_middle, personal_data, queries, spelling

ODD_TEXTS = [None, "", " ", "a", "é", "\x00", "<P>", "a <M", "<S", "😀é1" * 3000, "word " * 20000, "x" * 50000, "tab\tand\nline"]


def _documents(spark, texts, extra="text2 string, n long, form string"):
    rows = [(i, t, "other", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def _plain_fill(doc: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    first, last = sorted((a % (n + 1), b % (n + 1)))
    pre, mid, suf = ("".join(x) for x in (units[:first], units[first:last], units[last:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    if d % 100 < 20:
        return n, "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return n, "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_fill_in_middle_equals_a_plain_version_and_restores(spark):
    random.seed(4)
    texts = ODD_TEXTS + ["".join(random.choices("ab é<>PSM1\n", k=random.randint(0, 80))) for _ in range(300)]
    made = fill_in_middle.fill_in_middle(_documents(spark, texts))
    rows = made.withColumn("restored", fill_in_middle.restored(made["output"], made["form"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert tuple(r)[1:] == (*_plain_fill(r["doc_id"], text), text)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_empty_tables(spark):
    docs = _documents(spark, [])
    assert fill_in_middle.fill_in_middle(docs).count() == 0
    assert personal_data.personal_data(docs).count() == 0
    assert spelling.spelling_variants(docs).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_finds(text: str) -> list[tuple]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) if kind == "card" else 0
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_strict_finds_equal_plain_patterns():
    random.seed(5)
    for _ in range(20000):
        text = "".join(random.choices("aB._%+-@  ()0123456789.1.2-@é", k=random.randint(0, 60)))
        assert personal_data.strict_spans(text) == _plain_finds(text)
    # Runs without an end in sight take time in proportion to their length.
    for unit in ("a", "1", "1 ", "1.", "a.", "+1 ", "(1) "):
        personal_data.strict_spans(unit * 200_000)


def _people(i: int) -> str:
    r = random.Random(i)
    n = [r.randint(100, 999) for _ in range(4)]
    digits = [r.randint(0, 9) for _ in range(15)]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    card = "".join(map(str, [*digits, -total % 10]))
    return f"Write to jo.{n[0]}@mail{i % 9}.example.com or call +1 ({n[1]}) {n[2]}-{n[3]}0 today. Host {i % 256}.{n[0] % 256}.7.{n[1] % 256} took card {card} at once."


def test_trees_add_respelled_data_and_leave_other_numbers(spark):
    texts = [_people(i) for i in range(400)]
    texts += [f"The order 12{i:06} of 2024 weighs 1250 kg and costs 17.50 in all." for i in range(200)]
    asked = ["Please call (212) 555-0147 today.", "Please call 212-555-0147 today.", "Write to jo.5 [at] mail3 [dot] example [dot] com now.", "The total is 1234567 in 2024."]
    found = personal_data.personal_data(_documents(spark, texts + asked))
    got = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in found.collect()}
    assert all([s[:3] for s in got[i] if s[3]] == _plain_finds(t) for i, t in enumerate(texts))
    assert not any(got[i] for i in range(400, 600))
    seen = [[asked[i][s[0] : s[2]] for s in got[600 + i]] for i in range(4)]
    assert seen == [["(212) 555-0147"], ["212-555-0147"], ["jo.5 [at] mail3 [dot] example [dot] com"], []]
    redacted = {r["doc_id"]: r for r in personal_data.redacted(_documents(spark, texts + asked), found).collect()}
    assert redacted[600]["text"] == "Please call [phone] today." and redacted[600]["text2"] == "other"
    assert redacted[450]["text"] == texts[450]


def test_personal_data_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "x@y.z", "é x@y.z 1.2.3.4"]
    rows = {r["doc_id"]: r for r in personal_data.personal_data(_documents(spark, texts)).collect()}
    assert [len(rows[i]["found"]) for i in range(len(texts))] == [0] * len(ODD_TEXTS) + [1, 2]
    assert [tuple(s) for s in rows[len(texts) - 1]["found"]] == [(2, 0, 7, True), (8, 1, 15, True)]


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 40)  # so that common halves are dealt to several tiles
    random.seed(6)
    words = ["".join(random.choices("aàbÿ", weights=[5, 1, 3, 1], k=random.randint(3, 8))) for _ in range(700)]
    texts = [" ".join(random.choices(words, k=400)).upper().replace("À", "à").replace("Ÿ", "ÿ") for _ in range(20)]
    texts += ["9".join(words[:50]), "long" + "g" * 3000, "long" + "g" * 3000, "long" + "g" * 2999, "long" + "g" * 3000, *ODD_TEXTS]
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, expected = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if _near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        expected[w] = [forms[w], None, n, len(near), counts.get(forms[w])]
    for w, row in expected.items():
        root = w
        while forms[root]:
            root = forms[root]
        row[1] = root
    got = {r["word"]: list(r)[1:] for r in spelling.spelling_variants(_documents(spark, texts)).collect()}
    assert got == expected
    assert any(forms.values()) and max(map(len, got)) > 3000 or "long" + "g" * 3000 in got


def test_queries_return_checksums(spark, tmp_path):
    texts = ["Write x@y.example or 10.0.0.1", None, "plain words"]
    _documents(spark, texts).write.parquet(f"file://{tmp_path}/documents.parquet")
    spans = {r["doc_id"]: r for r in queries.personal_data_spans(spark, f"file://{tmp_path}").collect()}
    assert (spans[0]["n_email"], spans[0]["n_ip"], spans[0]["spans"]) == (1, 1, "email:6:17,ip:21:29")
    assert spans[0]["base_sha256"] == hashlib.sha256(b"email:6:17,ip:21:29").hexdigest()
    assert spans[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    for r in queries.fill_in_middle_texts(spark, f"file://{tmp_path}").collect():
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_personal_data_is_judged_by_all_finds(spark, monkeypatch):
    """Every find of a corpus with many of them is among the examples that the trees learn from."""
    tables = {}

    def stored(df, name):
        tables[name] = common.stored(df, name)
        return tables[name]

    monkeypatch.setattr(personal_data, "stored", stored)
    # Made-up phone numbers.
    texts = [f"call +1 555 {i // 10_000:03d} {i % 10_000:04d} now" for i in range(12_000)]
    personal_data.personal_data(_documents(spark, texts))
    shown = tables["personal_data"].where("role <> 'strict'").count()
    assert tables["personal_data_examples"].count() == shown >= 24_000
