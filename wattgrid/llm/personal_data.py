"""Personal data in texts: strict patterns, and boosted trees for what is written in other ways.

One pass over the texts finds what the strict patterns take (e-mail addresses, IPv4 addresses, payment cards,
phone numbers) and lets wide generators propose overlapping spans that might be the same things in other
spelling: a phone number without its country code, an address with ``(at)``.  Boosted trees judge each proposal by
its format and by the text around it.

The trees learn from all finds and proposals of the corpus itself.  Each strict find is also shown in other spellings (personal) and in those
spellings with its digits or parts spoiled (not personal).  The corpus' own proposals count as not personal, with the low
weight ``UNSURE``, as some are.  Each kind has its own threshold: the score that at most ``FALSE_SHARE`` of the spoiled
examples pass, measured on texts that the trees did not learn from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import slices, stored

KINDS = ["email", "ip", "card", "phone"]
FALSE_SHARE = 0.001
UNSURE = 0.05
#: Digit groups in the longest proposal.
GROUPS = 5

# A match may start inside a run of its own characters only where the last one ended, which keeps long runs linear.
_STRICT = {
    "email": regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_AT, _DOT = r"(?:\s?[(\[{]\s?at\s?[)\]}]\s?|\s@\s|@)", r"(?:\s?[(\[{]\s?dot\s?[)\]}]\s?|\s\.\s|\.)"
_PARTS = re.compile(_DOT)
_MAIL = regex.compile(rf"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+{_AT}[\w-]++(?:{_DOT}[\w-]++)++")
_AT_MARK = re.compile(r"@|[(\[{]\s?at\s?[)\]}]")
_NUMBER = re.compile(r"[0-9](?<![\w.][0-9])[0-9]*+(?:[\x20./()-]{1,2}[0-9]++)*+")
_GROUP = re.compile(r"[0-9]+")
#: Words before a span that tell what it is; the last group tells that it is something else.
_CUES = [
    re.compile(rf"\b(?:{words})\b", re.IGNORECASE)
    for words in ("mail|e-mail|email|contact", "ip|host|server|address", "card|visa|credit|debit", "tel|telephone|phone|call|mobile|fax",
                  "order|invoice|isbn|id|no|nr|ref|version|part|article")
]
_SPAN = "doc_id long, kind int, start long, end long, role string, run long, features array<double>"


def _luhn(digits: str) -> bool:
    n = np.frombuffer(digits.encode(), np.uint8)[::-1].astype(np.int64) - 48
    n[1::2] *= 2
    return int((n - 9 * (n > 9)).sum()) % 10 == 0


def _small(part: str) -> bool:
    """Whether a number of any length is at most 255."""
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def _holds(kind: str, found: str) -> bool:
    """The check that a strict match has to pass."""
    if kind == "email":
        return True
    groups = _GROUP.findall(found)
    size = sum(map(len, groups))
    if kind == "ip":
        return all(map(_small, groups))
    return 10 <= size <= 15 if kind == "phone" else 14 <= size <= 19 and _luhn("".join(groups))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all strict finds in order; ``kind`` counts through ``KINDS``."""
    asked = {"email": "@" in text, "phone": "+" in text}
    spans = [
        (m.start(), number, m.end())
        for number, kind in enumerate(KINDS)
        if asked.get(kind, True)
        for m in _STRICT[kind].finditer(text)
        if _holds(kind, m.group())
    ]
    return sorted(spans)


def _features(kind: int, span: str, before: str, after: str) -> list[float]:
    # Only the parts of an address count, not the letters and digits in them.
    groups = _GROUP.findall(span) if kind else []
    sizes = [len(g) for g in groups] or [0]
    digits = "".join(groups)
    last = before[-1:]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(_PARTS.findall(span))), float(len(digits)), float(len(groups)), float(sizes[0]), float(sizes[-1]), float(max(sizes)), float(min(sizes)),
        *(float(span.count(c)) for c in ("+( -./" if kind else "@[({ .")),
        float(0 < len(digits) < 20 and _luhn(digits)), float(all(map(_small, groups))), float(digits[:1] == "0"),
        float(last.isalpha()), float(last.isspace()), float(last in tuple("#$€£=:")), float(after[:1].isalnum()), float(after[:1] in tuple("%€$£")),
        *(float(cue.search(before) is not None) for cue in _CUES),
    ]


def _proposals(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Overlapping ``(kind, start, end, run)`` that might be personal data; spans of one ``run`` may overlap."""
    if _AT_MARK.search(text):
        for m in _MAIL.finditer(text):
            yield 0, m.start(), m.end(), m.start()
    for run in _NUMBER.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, run.start(), run.end())]
        for i in range(len(groups)):
            size = 0
            for j in range(i, min(len(groups), i + GROUPS)):
                size += groups[j][1] - groups[j][0]
                if size > 19:
                    break
                start, end = groups[i][0], groups[j][1]
                # An opening mark belongs to the number that follows.
                while start and text[start - 1] in "(+":
                    start -= 1
                for kind, fits in ((1, j - i == 3 and size <= 12), (2, size >= 13), (3, 7 <= size <= 15)):
                    if fits:
                        yield kind, start, end, run.start()


def _respelled(kind: int, span: str) -> tuple[str, str]:
    """A strict find in another spelling, and that spelling spoiled."""
    dice = zlib.crc32(span.encode())
    groups = _GROUP.findall(span)
    digits = "".join(groups)
    if kind == 0:
        name, _, host = span.partition("@")
        at, dot = ((" [at] ", " [dot] "), ("(at)", "."), (" @ ", " . "))[dice % 3]
        return name + at + host.replace(".", dot), name + at + host.replace(".", "")
    if kind == 1:
        mark = "- /"[dice % 3]
        return mark.join(groups), mark.join([*groups[:3], str(256 + dice % 700)])
    if kind == 2:
        mark = "./"[dice % 2]
        parts = mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
        return parts, parts[:-1] + str((int(parts[-1]) + 1 + dice % 9) % 10)
    local = digits[-10:]
    shape = ("({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}")[dice % 4]
    return shape.format(local[:3], local[3:6], local[6:]), shape.format(local[:1], local[1:8], local[8:])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "kind", "start", "end", "role", "run", "features"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.float64())]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for batch in batches:
        for part in slices(batch, "text"):
            rows: list[tuple] = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                strict = strict_spans(text)
                for start, kind, end in strict:
                    before, after = text[max(0, start - 24) : start], text[end : end + 2]
                    rows.append((doc, kind, start, end, "strict", start, None))
                    for role, spelling in zip(("personal", "other"), _respelled(kind, text[start:end]), strict=True):
                        rows.append((doc, kind, start, end, role, start, _features(kind, spelling, before, after)))
                starts, reach = [s for s, _, _ in strict], 0
                ends = [reach := max(reach, e) for _, _, e in strict]
                at = 0
                for kind, start, end, run in sorted(_proposals(text), key=lambda p: p[2]):
                    # Strict finds that start before the proposal's end; the furthest end among them tells whether one overlaps.
                    while at < len(starts) and starts[at] < end:
                        at += 1
                    if not at or ends[at - 1] <= start:
                        found = _features(kind, text[start:end], text[max(0, start - 24) : start], text[end : end + 2])
                        rows.append((doc, kind, start, end, "proposal", run, found))
                    if len(rows) >= 10_000:
                        yield table(rows)
                        rows = []
            yield table(rows)


def _judged(found: DataFrame) -> DataFrame:
    """The proposals that the trees take for personal data, the best of those that overlap in one run."""
    shown = found.where("role <> 'strict'")
    proposals = found.where("role = 'proposal'")
    if shown.isEmpty():
        return proposals.drop("features")
    examples = stored(shown.select(
        "kind", "role", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out"),
        (F.col("role") == "personal").cast("double").alias("label"),
        F.when(F.col("role") == "proposal", UNSURE).otherwise(1.0).alias("weight"), "features",
    ), "personal_data_examples").withColumn("features", array_to_vector("features"))
    learnt = examples.where("NOT held_out")
    if learnt.select("label").distinct().count() < 2:
        return proposals.where("false").drop("features")
    # Large leaves keep the trees from learning single proposals by heart, which they judge later.
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.5, minInstancesPerNode=20, seed=7, weightCol="weight").fit(learnt)

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    limits = scored(examples.where("held_out AND role = 'other'")).groupBy("kind").agg(F.percentile("score", F.lit(1 - FALSE_SHARE)).alias("limit"))
    passed = scored(proposals.withColumn("features", array_to_vector("features"))).join(F.broadcast(limits), "kind").where("score > limit AND score > 0.5")
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("score", F.col("end") - F.col("start"), -F.col("start"), -F.col("kind")))
    return passed.groupBy("doc_id", "run").agg(best.alias("_best")).select("doc_id", "_best.*")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id`` and ``found``, an array of ``(start, kind, end, strict)`` in order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Places count code points, ``end`` excluded; ``kind`` counts
    through ``KINDS``.  Every strict find is listed.  The trees add spans that overlap none of them.  A null or
    empty text has none.  Rows that share a ``doc_id`` give one row with the finds of all.  An empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_find, _SPAN), "personal_data")
    spans = found.where("role = 'strict'").select("doc_id", "start", "kind", "end", F.lit(True).alias("strict")).unionByName(
        _judged(found).select("doc_id", "start", "kind", "end", F.lit(False).alias("strict"))
    )
    everyone = texts.select("doc_id", F.lit(None).cast("struct<start:bigint,kind:int,end:bigint,strict:boolean>").alias("span"))
    rows = everyone.unionByName(spans.select("doc_id", F.struct("start", "kind", "end", "strict").alias("span")))
    return rows.groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("found"))


def _cut(text: str | None, found: list | None) -> str | None:
    parts, at = [], 0
    for start, kind, end, _ in found or []:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of :func:`personal_data` replaced by its kind in brackets, as ``[email]``.

    All columns stay.  A null text stays null.
    """
    spans = found.select("doc_id", F.col("found").alias("_found"))
    return docs.join(spans, "doc_id", "left").withColumn("text", F.udf(_cut, "string", useArrow=True)("text", "_found")).select(*docs.columns)
