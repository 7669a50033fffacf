"""Find and redact personal data: strict patterns, and a model for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers written in full
are found by pattern and check (number ranges, digit counts, the Luhn sum).
Loose patterns also propose every stretch that could be one of these, such as a
phone number without its country prefix or an address with a spelled at sign.
Boosted trees score the proposals, and those above a threshold calibrated on
held-out examples are added. The examples are strict finds, rewritten in place
to forms that the strict patterns miss.

Null and empty texts hold nothing. Repeated rows are each judged on their own.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.boosting import LEVELS, BoostedTrees
from panelkit.llm.text import blocks

KINDS = ("email", "ip", "card", "phone")
BLOCK_ROWS = 1 << 16
STEPS = 1 << 12
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]++(?:[ ().\-/]{1,3}[0-9]++)*+")
GROUP = re.compile("[0-9]+")
BESIDE_LEFT = re.compile(r"[0-9]([ ().\-/]{1,3})$")
BESIDE_RIGHT = re.compile(r"([ ().\-/]{1,3})[0-9]")
DIGITS = frozenset("0123456789")
ANY_DIGIT = str.maketrans("123456789", "0" * 9)
SPELLED_SIGN = re.compile(r"(?i)\s?[(\[]\s?at\s?[)\]]\s?")
SPELLED_DOMAIN = re.compile(r"(?i)[a-z0-9-]++(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)[a-z0-9-]++)+")
CONTACT = re.compile(r"(?i)call|phone|tel|fax|mail|contact|card|visa|address|mobile")
REFERENCE = re.compile(r"(?i)version|page|section|token|key|=|\"|no\.|isbn")
# What every strict find and every proposal contains: a sign, a prefix, an IP address or seven digits close together.
TRACE = r"(?is)@|[(\[].?at.?[)\]]|\+[0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ ().\-/]{0,3}[0-9]){6}"
Span = tuple[int, int, str]
SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
          "base_sha256 string, spans string, n_added long")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses that don't overlap, in time linear in the text."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        before = LOCAL.match(text[done:sign][::-1]).end()
        domain = DOMAIN.match(text, sign + 1) if before else None
        done = domain.end() if domain else sign + 1
        if domain:
            yield sign - before, done, "email"
        sign = text.find("@", done)


def spelled_emails(text: str) -> Iterator[Span]:
    """Addresses with a spelled at sign, also in time linear in the text."""
    done = 0
    for sign in SPELLED_SIGN.finditer(text):
        before = LOCAL.match(text[done:sign.start()][::-1]).end()
        domain = SPELLED_DOMAIN.match(text, sign.end()) if before else None
        done = sign.end()
        if domain:
            yield sign.start() - before, domain.end(), "email"


def with_trace(texts: pa.Array) -> list[str | None]:
    """``texts``, with None for those that hold no personal data and nothing that could be.

    One fast search over a whole column spares most texts the patterns of each kind.
    """
    found = pc.match_substring_regex(texts, TRACE).to_pylist()
    return [text.as_py() if trace else None for text, trace in zip(texts, found, strict=True)]


def strict_spans(text: str) -> list[Span]:
    """Personal data written in full, by start and kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def proposals(text: str, start_at: int = 0, end_at: int | None = None) -> list[Span]:
    """Every stretch that could be personal data; they may overlap.

    Numbers that don't reach into the part from ``start_at`` to ``end_at`` are left out.
    """
    found = []
    for m in NUMBER.finditer(text):
        if m.end() <= start_at or end_at is not None and m.start() > end_at:
            continue
        groups = [g.span() for g in GROUP.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            count, opened = 0, start - (text[max(0, start - 1):start] == "(")
            for j in range(i, len(groups)):
                count += groups[j][1] - groups[j][0]
                if count > 19:
                    break
                if count >= 7:
                    end = groups[j][1]
                    kind = "ip" if j - i == 3 == text.count(".", start, end) else "card" if count > 15 else "phone"
                    found.append((opened, end, kind))
    return found + list(spelled_emails(text))


def describe(text: str, span: Span) -> list[int]:
    """Form and surroundings of a proposal, without the marks that the strict patterns ask for."""
    start, end, kind = span
    inside, before, after = text[start:end], text[max(0, start - 24):start].rstrip("+"), text[end:end + 24]
    form = describe_form(kind, *(part.translate(ANY_DIGIT) for part in (inside, before, after)))
    return [*form, len(DIGITS.intersection(inside))]


@lru_cache(1 << 14)
def describe_form(kind: str, inside: str, before: str, after: str) -> tuple[int, ...]:
    """What doesn't depend on which digits a proposal has; logs repeat the same few forms."""
    groups = [len(g) for g in GROUP.findall(inside)] or [0]
    beside = [BESIDE_LEFT.search(before), BESIDE_RIGHT.match(after)]
    return (KINDS.index(kind), len(inside), sum(groups), len(groups), groups[0], groups[-1], max(groups),
            inside.count("."), inside.count("-"), inside.count(" "), inside.count("("),
            before[-1:].isalnum(), after[:1].isalnum(),
            len(CONTACT.findall(before)), len(REFERENCE.findall(before)), len(digits_of(before + after)),
            *(0 if m is None else 1 if m[1] == " " else 2 for m in beside))


def rewritten(text: str, span: Span) -> Iterator[tuple[str, list[Span]]]:
    """The surroundings of a strict find, which is written as the strict patterns miss it, and its new spans."""
    start, end, kind = span
    find, forms = text[start:end], []
    if kind == "email":
        name, host = find.split("@")
        forms = [[f"{name} (at) {host}"], [f"{name}[at]{host}"], [f"{name} (at) {host.replace('.', ' (dot) ')}"]]
    elif kind == "phone":
        groups = GROUP.findall(find)
        forms = [[find[1:]]]
        if len(groups) > 1 and len(groups[0]) <= 3 and len("".join(groups[1:])) >= 7:
            local = [find[len(groups[0]) + 1:].lstrip(" ).-"), *(mark.join(groups[1:]) for mark in "- .")]
            forms += [[form] for form in local] + [[form, form] for form in local]
    before, after = text[max(0, start - 100):start], text[end:end + 100]
    for form in forms:
        at, spans = len(before), []
        for part in form:
            spans.append((at, at + len(part), kind))
            at += len(part) + 1
        yield f"{before}{' '.join(form)}{after}", spans


@dataclass
class SpanModel:
    """Chooses among proposals; without a threshold it chooses none."""

    trees: BoostedTrees
    threshold: float = 2.0

    def choose(self, text: str, taken: list[Span]) -> list[Span]:
        """The best proposals that overlap neither a span in ``taken`` nor each other."""
        if self.threshold > 1:
            return []
        free = apart(proposals(text), taken)
        if not free:
            return []
        chance = self.trees.chance(np.array([describe(text, s) for s in free], float))
        added: list[Span] = []
        for i in np.argsort(-chance, kind="stable"):
            if chance[i] < self.threshold:
                break
            # Chosen spans don't overlap, so only the neighbours can.
            at = bisect_left(added, free[i])
            if not overlaps(free[i], added[max(0, at - 1):at + 1]):
                added.insert(at, free[i])
        return added


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[1] for start, end, _ in others)


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none in ``taken``."""
    if not taken or not spans:
        return spans
    starts, ends = np.array(sorted((start, end) for start, end, _ in taken)).T
    reach = np.append(0, np.maximum.accumulate(ends))
    begin, end = np.array([s[:2] for s in spans]).T
    return [spans[k] for k in np.flatnonzero(reach[np.searchsorted(starts, end)] <= begin)]


def span_examples(docs: DataFrame) -> DataFrame:
    """What all texts teach about proposals: their features as bytes, and how often each case occurs.

    Every e-mail address and phone number found strictly is rewritten. Proposals
    that match it are ``personal``, those that cut or exceed it are not. All
    proposals apart from strict finds are listed too, but not ``known`` to be
    either. Examples from a third of the texts are ``held`` out.
    """
    def features(text: str, span: Span) -> bytes:
        return bytes(min(value, LEVELS - 1) for value in describe(text, span))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            seen: Counter = Counter()
            for text in filter(None, with_trace(batch.column("text"))):
                strict, held = strict_spans(text), zlib.crc32(text.encode()) % 3 == 0
                seen.update((features(text, s), False, False, held) for s in apart(proposals(text), strict))
                for find in strict:
                    for example, spans in rewritten(text, find):
                        seen.update((features(example, s), s[:2] in [p[:2] for p in spans], True, held)
                                    for s in proposals(example, spans[0][0], spans[-1][1]) if overlaps(s, spans))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, (*key, n), strict=True)) for key, n in seen.items()], schema=schema)

    schema = pa.schema([("features", pa.binary()), ("personal", pa.bool_()), ("known", pa.bool_()),
                        ("held", pa.bool_()), ("n", pa.int64())])
    return (docs.select("text").mapInArrow(run, "features binary, personal boolean, known boolean, held boolean, n long")
            .groupBy("features", "personal", "known", "held").agg(F.sum("n").alias("n")))


def example_blocks(docs: DataFrame) -> RDD:
    """The examples as blocks of arrays: features, personal, known, held, n."""
    def run(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray, ...]]:
        for part in batched(rows, BLOCK_ROWS):
            features, *others = zip(*part, strict=True)
            yield np.frombuffer(b"".join(features), np.uint8).reshape(len(part), -1), *map(np.array, others)

    examples = span_examples(docs).persist()
    result = examples.coalesce(1 + examples.count() // BLOCK_ROWS).rdd.mapPartitions(run).persist()
    result.count()
    examples.unpersist()
    return result


def step_of(trees: BoostedTrees, features: np.ndarray) -> np.ndarray:
    """Chances in ``STEPS`` equal steps, so that they can be counted."""
    return np.minimum(trees.chance(features) * STEPS, STEPS - 1).astype(int)


def held_out_chances(examples: RDD, trees: BoostedTrees) -> np.ndarray:
    """How many held-out examples have each chance: first ordinary text, then personal data."""
    def run(block: tuple[np.ndarray, ...]) -> np.ndarray:
        features, personal, _, held, n = block
        return np.bincount(personal * STEPS + step_of(trees, features), n * held, 2 * STEPS).reshape(2, STEPS)

    return examples.map(run).treeReduce(np.add)


def fit_trees(examples: RDD) -> BoostedTrees | None:
    """Trees for the examples that aren't held out, if these are of both kinds."""
    def run(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        features, personal, _, held, n = block
        return features[~held], personal[~held].astype(int), n[~held]

    rows = examples.map(run).persist()
    both = rows.map(lambda block: np.bincount(block[1], block[2], 2)).treeReduce(np.add).all()
    trees = BoostedTrees().fit(rows) if both else None
    rows.unpersist()
    return trees


def learn_spans(examples: RDD, precision: float) -> SpanModel:
    """Fit twice: the first trees tell which of the unknown proposals are surely ordinary text."""
    none = SpanModel(BoostedTrees())
    first = None if examples.isEmpty() else fit_trees(examples)
    personal = held_out_chances(examples, first)[1] if first else np.zeros(STEPS)
    if not personal.any():
        return none
    lowest = np.searchsorted(np.cumsum(personal), 0.05 * personal.sum(), side="right")

    def clear(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        used = block[2] | (step_of(first, block[0]) < lowest)
        return tuple(part[used] for part in block)

    examples = examples.map(clear)
    trees = fit_trees(examples)
    if not trees:
        return none
    ordinary, personal = np.cumsum(held_out_chances(examples, trees)[:, ::-1], axis=1)[:, ::-1]
    good = np.flatnonzero((personal > 0) & (personal >= precision * (personal + ordinary)))
    return SpanModel(trees, max(0.5, float(good[0]) / STEPS)) if len(good) else none


def fit_span_model(docs: DataFrame, precision: float = 0.95) -> SpanModel:
    """Learn what personal data looks like from every find and proposal in ``docs``.

    Proposals that are not known to be personal data or not count as ordinary
    text only if they score below nearly all held-out rewritten finds, and are
    left out otherwise. Trees are fitted on two thirds of the texts; the
    threshold is the lowest one at which examples from the remaining third are
    chosen with the given precision.
    """
    examples = example_blocks(docs)
    model = learn_spans(examples, precision)
    examples.unpersist()
    return model


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per row of ``docs``: counts and digest of the strict finds, and all spans.

    Positions count characters; a span is written ``kind:start:end``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), with_trace(batch.column("text")), strict=True):
                strict = strict_spans(text or "")
                added = model.choose(text or "", strict)
                kinds = [s[2] for s in strict]
                every = sorted(strict + added, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((doc_id, *map(kinds.count, KINDS), sha256(written(strict).encode()).hexdigest(),
                             written(every), len(added)))
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows), strict=True)), schema=pa.schema(
                [(n, pa.string() if n in ("base_sha256", "spans") else pa.int64()) for n in names]))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets."""
    parts, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; null texts stay null."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = []
            for text, traced in zip(batch.column("text").to_pylist(), with_trace(batch.column("text")), strict=True):
                strict = strict_spans(traced or "")
                spans = strict + model.choose(traced or "", strict)
                texts.append(redact(text, spans) if spans else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return personal_data_spans(docs, fit_span_model(docs))
