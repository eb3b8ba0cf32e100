"""Find personal data: fixed patterns, and identifiers that only their surroundings give away.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  The words around what they find become lexical patterns.  Other
tokens with digits or an ``@`` are linked to the patterns they occur in, and
Spark scores this graph in rounds: a pattern is as good as its known instances
weigh against those that speak against it, an instance as its patterns together.
Against a pattern speak instances of another kind and ordinary numbers, which
mostly follow words that no known instance follows.  Other unknown instances are
what the search is for and do not count.  Instances held by patterns with enough
support and trust are reported as further spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved
from panelrank.llm.words import text_chunks

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from its others too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9@]\S*(?: [(0-9][0-9().-]*(?![^\s,;:!?]))*")  # with further groups of digits
DIGIT = re.compile(r"[0-9]")
EDGE = "\"'()[]{}<>,;:.!?"

ROUNDS = 3
SUPPORT = 5  # distinct known instances behind a pattern
CONFIDENCE = 0.8
LEAST_KNOWN = 0.3  # share of a pattern's instances that must be known before it tells anything about the rest

SPANS = "array<struct<kind int, start int, stop int>>"
CONTEXTS = "array<struct<kind int, start int, stop int, instance string, patterns array<string>>>"
FOUND = f"doc_id long, spans {SPANS}, contexts {CONTEXTS}"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, looked for from each ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by kind and place."""
    spans = [(0, *span) for span in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((1, m.start(), m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, m.start(), m.end()))
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def contexts(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Known spans and further identifier-like tokens, each with the patterns around it."""
    places, taken = list(spans), sorted((start, end) for _, start, end in spans)
    for m in TOKEN.finditer(text):
        start = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        token = text[start : m.end()]
        left, right = len(token) - len(token.lstrip(EDGE)), len(token.rstrip(EDGE))
        start, end = start + left, start + right
        while taken and taken[0][1] <= start:
            taken.pop(0)
        free = not taken or taken[0][0] >= end
        if free and end > start and (len(DIGIT.findall(text[start:end])) >= 4 or "@" in text[start:end]):
            places.append((-1, start, end))
    found = []
    for kind, start, end in places:
        before, after = _words(text, start, -1, 2), _words(text, end, 1, 1)
        patterns = ([" ".join(["<", *before])] if len(before) == 2 else []) + ([f"{before[-1]} <> {after[0]}"] if before and after else [])
        found.append({"kind": kind, "start": start, "stop": end, "instance": text[start:end].lower(), "patterns": patterns})
    return found


def _words(text: str, at: int, step: int, count: int) -> list[str]:
    """Up to ``count`` whole words before or after a place, in lower case, with digits made equal."""
    size = 64
    while True:
        part = text[max(at - size, 0) : at] if step < 0 else text[at : at + size]
        words, whole = part.split(), size >= (at if step < 0 else len(text) - at)
        if whole or len(words) > count:
            words = words[-count:] if step < 0 else words[:count]
            return [DIGIT.sub("0", w.lower()) for w in words]
        size *= 4


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    context = pa.struct([*span, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch, texts in text_chunks(batches):
        decoded = [t.decode() for t in texts]
        spans = [known_spans(t) for t in decoded]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in own] for own in spans], pa.list_(span)),
                pa.array([contexts(t, own) for t, own in zip(decoded, spans, strict=True)], pa.list_(context)),
            ],
            names=["doc_id", "spans", "contexts"],
        )


def discovered(found: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``(instance, kind)`` of unknown instances that trusted patterns hold."""
    places = found.select(F.inline("contexts"))
    edges = saved(places.select("kind", "instance", F.explode("patterns").alias("pattern")).distinct(), "pattern-graph")
    known = edges.where("kind >= 0").select("instance", "kind", F.lit(1.0).alias("trust")).distinct()
    seeded = edges.where("kind >= 0").select("pattern", F.lit(0.0).alias("plain")).distinct()
    ordinary = (
        edges.where("kind < 0 AND pattern LIKE '< %'").join(seeded, "pattern", "left")
        .groupBy("instance").agg(F.avg(F.coalesce("plain", F.lit(1.0))).alias("plain"))
        .where("plain > 0.5")
    )
    sizes = saved(
        edges.select("instance", "pattern").distinct().join(ordinary, "instance", "left")
        .groupBy("pattern").agg(F.count("*").alias("size"), F.count("plain").alias("against"))
        .where(F.col("size") > support),
        "pattern-sizes",
    )
    trusted = known
    for _ in range(rounds):
        patterns = (
            edges.select("instance", "pattern").distinct()
            .join(trusted, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("trust").alias("trust"), F.count("*").alias("members"))
            .groupBy("pattern")
            .agg(F.max(F.struct("trust", "kind", "members")).alias("best"), F.sum("trust").alias("all"))
            .join(sizes, "pattern")
            .where((F.col("best.members") >= support) & (F.col("best.trust") >= LEAST_KNOWN * F.col("size")))
            .select("pattern", F.col("best.kind").alias("found"), (F.col("best.trust") / (F.col("all") + F.col("against"))).alias("score"))
            .where(F.col("score") >= confidence)
        )
        # Together, patterns miss an instance only if each of them does.
        missed = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        new = edges.where("kind < 0").join(patterns, "pattern").groupBy("instance", F.col("found").alias("kind")).agg((1 - missed).alias("trust"))
        new = saved(new.join(known.select("instance"), "instance", "left_anti"), "trusted-instances")
        trusted = known.unionByName(new)
    return new.groupBy("instance").agg(F.max(F.struct("trust", "kind")).alias("best")).select("instance", F.col("best.kind").alias("as_kind"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of the fixed patterns per document, a digest of their spans, and all spans with the discovered ones.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A span is
    ``kind:start:end`` in code points, end exclusive.  Null and empty texts have
    none.  Every row gives a row, but rows that repeat a ``doc_id`` share their
    discovered spans.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(docs.mapInArrow(_scan, FOUND), "personal-data")
    places = found.select("doc_id", F.inline("contexts")).where("kind < 0").join(discovered(found), "instance")
    span = F.struct(F.col("as_kind").alias("kind"), "start", "stop")
    more = places.groupBy("doc_id").agg(F.collect_set(span).alias("more"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    every = F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))
    return found.join(more, "doc_id", "left").select(
        "doc_id", *counts, F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"), _joined(every).alias("spans")
    )


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every text of the whole ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
