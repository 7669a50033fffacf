"""Every text job on small rows against a plain version of the same rule. All texts are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from panelkit.llm import (benchmark_overlap, licenses, near_duplicates, packing, personal_data, quality_rules,
                          relative_parsing, repeated_strings, toxicity, url_rules)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ré", "tu", "za") for b in ("n", "sto", "vel", "ri", "da")]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, repeated ids, null and empty texts, one long text."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))
    passage, base = text(30), text(80)
    rows = [(i, text(draw.randrange(60, 120))) for i in range(20)]
    rows += [(20, base), (21, base), (22, base + " " + text(3)), (22, base), (None, base), (23, f"{text(9)} {passage} {text(9)}")]
    rows += [(24, f"{text(5)}\n{passage}, {text(5)}"), (25, None), (26, ""), (27, "one two"), (28, "one two"), (29, text(6000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, key int").repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def as_text(rows) -> list[str]:
    return sorted(map(str, map(tuple, rows)))


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings(docs, texts, keep_first):
    data = [(i, (t or "").encode()) for i, t in texts]
    order = sorted(range(len(data)), key=lambda k: (data[k][0] is not None, data[k][0] or 0, data[k][1]))
    seen, first = Counter(), {}
    for k in order:
        for s in range(len(data[k][1]) - 39):
            part = data[k][1][s:s + 40]
            seen[part] += 1
            first.setdefault(part, (data[k], s))
    expected = []
    for row in data:
        gone = set()
        for s in range(len(row[1]) - 39):
            part = row[1][s:s + 40]
            if seen[part] > 1 and not (keep_first and first[part] == (row, s)):
                gone |= set(range(s, s + 40))
        expected.append((row[0], len(row[1]), len(gone)))
    found = repeated_strings.remove_repeated_strings(docs, 40, keep_first).select("doc_id", "n_bytes", "n_removed").collect()
    assert as_text(found) == as_text(expected)


def test_parsing_removes_what_earlier_documents_hold(docs, texts):
    least: dict = {}
    rank = lambda i: -1 if i is None else i
    for i, t in texts:
        for s in range(len(w := words(t)) - 12):
            least[tuple(w[s:s + 13])] = min(rank(i), least.get(tuple(w[s:s + 13]), 10**9))
    expected = []
    for i, t in texts:
        w, gone = words(t), set()
        for s in range(len(w) - 12):
            if least[tuple(w[s:s + 13])] < rank(i):
                gone |= set(range(s, s + 13))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = relative_parsing.parse_against_corpus(docs).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert as_text(found) == as_text(expected)


def test_near_duplicate_classes(docs):
    found = near_duplicates.near_duplicate_classes(docs)
    classes = {r.doc_id: (r.class_id, r.n_links) for r in found.collect() if r.doc_id not in (None, 22)}
    assert {i: c for i, c in classes.items() if c[1]} == {20: (20, 4), 21: (20, 4), 27: (27, 1), 28: (27, 1)}
    kept = [r.doc_id for r in near_duplicates.keep_one_per_class(docs).collect()]
    assert len(kept) == 20 + 1 + 2 + 2 + 1 + 1 and {25, 26, 27, 29} <= set(kept)


def test_links_of_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    runs = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        w = words(text)
        runs[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    holders, common = {}, Counter()
    for doc_id, own in runs.items():
        for run in own:
            common.update((other, doc_id) for other in holders.get(run, ()))
            holders.setdefault(run, []).append(doc_id)
    links = Counter()
    for (a, b), n in common.items():
        if n >= 0.8 * (len(runs[a]) + len(runs[b]) - n):
            links.update((a, b))
    found = {r.doc_id: r.n_links for r in near_duplicates.document_classes(spark, sf001).collect()}
    assert set(found) == set(runs) and all(found[d] <= links[d] for d in found)
    assert sum(found.values()) >= 0.9 * sum(links.values()) > 0


def test_clashing_column_names(docs):
    named = docs.withColumnsRenamed({"key": "__key"})
    assert near_duplicates.keep_one_per_class(named).columns == named.columns
    benchmark = docs.limit(1).withColumnRenamed("doc_id", "item_id")
    assert benchmark_overlap.drop_contaminated(named, benchmark).columns == named.columns


@pytest.mark.parametrize("length, edits", [(60, 1), (200, 5), (300, 2)])
def test_links_of_a_group_larger_than_a_part(spark, length, edits):
    """From groups in which most pairs must be compared to those that the typical text settles."""
    draw = random.Random(8)
    base = [draw.choice(WORDS) + str(k) for k in range(length)]
    rows = []
    for i in range(300):
        own = list(base)
        for k in range(draw.randint(1, edits)):
            own[draw.randrange(length)] = f"own{i}-{k}"
        rows.append((i, " ".join(own)))
    rows += [(300, " ".join(reversed(base))), (301, None), (302, rows[5][1]), (303, rows[5][1])]
    runs = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [words(t)]}
    near = lambda a, b: 5 * len(a & b) >= 4 * len(a | b) > 0
    links = {i: [j for j in runs if j != i and near(runs[i], runs[j])] for i in runs}
    least = {i: i for i in runs}
    for _ in runs:
        least = {i: min(least[j] for j in (i, *links[i])) for i in runs}
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (least[i], len(links[i])) for i in runs}


def test_benchmark_passages_and_short_items(spark, docs, texts):
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), texts[25][1])), (2, "One, two!"), (3, None), (4, "")]
    found = benchmark_overlap.benchmark_hits(docs, spark.createDataFrame(items, "item_id int, text string"))
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect() if r.n_hit}
    assert hits[27] == hits[28] == (2, ["2"])
    assert 25 not in hits and hits[24][0] >= 13
    empty = benchmark_overlap.benchmark_hits(docs, spark.createDataFrame(items[2:], "item_id int, text string"))
    assert empty.count() == len(texts) and empty.where("n_hit > 0").isEmpty()


def test_benchmark_passages_in_rows_without_an_id(spark, texts):
    base = texts[20][1]
    docs = spark.createDataFrame([(None, base), (1, base), (None, texts[0][1]), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, base)], "item_id int, text string")
    hits = benchmark_overlap.benchmark_hits(docs, items).select("doc_id", "n_hit").collect()
    assert as_text(hits) == as_text([(None, 80), (1, 80), (None, 0), (None, 0)])
    assert as_text(benchmark_overlap.drop_contaminated(docs, items).collect()) == as_text([(None, texts[0][1]), (None, None)])


def test_personal_data_is_found_and_redacted(spark):
    text = "Mail an.na+x@mail.example.org, 10.0.0.255 or 10.0.0.256, 4111 1111 1111 1111, +1 (555) 010-9999."
    spans = personal_data.strict_spans(text)
    assert [text[a:b] for a, b, _ in spans] == ["an.na+x@mail.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert personal_data.redact(text, spans) == "Mail <EMAIL>, <IP> or 10.0.0.256, <CARD>, <PHONE>."
    docs = spark.createDataFrame([(1, text), (None, None), (2, "")], "doc_id long, text string")
    rows = personal_data.personal_data_spans(docs, personal_data.fit_span_model(docs)).collect()
    assert [r.base_sha256 for r in rows if r.doc_id == 2] == [sha256(b"").hexdigest()] and len(rows) == 3


def test_strict_finds_follow_their_patterns():
    draw = random.Random(9)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(n) <= 255 for n in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda t: 12 <= len(re.sub(r"\D", "", t)) <= 19 and luhn(re.sub(r"\D", "", t))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(re.sub(r"\D", "", t)) <= 15)}
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    for n in range(4000):
        text = "".join(draw.choice(["0.", "12", "255", "7", " ", "-", "+", "(", "@", ".", "a", "b.é", "%", "4111 1111 1111 1111"][:13 + n % 2])
                       for _ in range(draw.randrange(40)))
        want = [(*m.span(), kind) for kind, (pattern, holds) in checks.items() for m in re.finditer(pattern, text, re.ASCII) if holds(m[0])]
        assert personal_data.strict_spans(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2]))), text


def test_only_texts_with_a_trace_are_searched_closely(spark):
    # All numbers and addresses are made up for the test.
    draw = random.Random(5)
    parts = ["0.", "12", "255", "7", " ", "-", "+", "(", ")", "/", ".", "é", "\n", "@", "a", "b.c", "(at)", "[\u00a0At\n]", "(\u2003aT )", "4111 1111"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(16))) for _ in range(20_000)]
    found = [bool(personal_data.strict_spans(t) or personal_data.proposals(t)) for t in texts]
    column = pa.array([*texts, None])
    kept = [text for at in range(0, len(column), 999) for text in personal_data.with_trace(column.slice(at, 999))]
    assert 2000 < sum(found) < 18_000 and kept.pop() is None and kept.count(None) > 2000
    assert all(k == t if f else k in (None, t) for t, k, f in zip(texts, kept, found))

    plain, model = [None, "", "ka\n12 (3)", "été 2024"], personal_data.SpanModel(personal_data.BoostedTrees())
    docs = spark.createDataFrame([*enumerate([*plain, "x@mail.example.org", "10.0.0.1"]), (0, None)], "doc_id long, text string")
    assert [r.text for r in personal_data.redact_documents(docs, model).orderBy("doc_id").collect()] == [None, *plain, "<EMAIL>", "<IP>"]


def test_long_logs_take_time_in_proportion():
    class Chance:
        def chance(self, features):
            return features[:, 2] % 7 / 7

    draw, took = random.Random(1), []
    for lines in (2000, 16_000):
        text = "\n".join(f"2024-01-{draw.randrange(10, 28)} 10.2.3.{draw.randrange(255)} {draw.randrange(10**9)} a@b.org +49 30 {draw.randrange(10**7)}"
                         for _ in range(lines))
        start = time.process_time()
        assert personal_data.SpanModel(Chance(), 0.1).choose(text, personal_data.strict_spans(text))
        took.append(time.process_time() - start)
    assert took[1] < 24 * took[0]


def test_local_numbers_and_spelled_addresses_are_added(spark):
    # All names, numbers and tokens are made up for the test.
    draw = random.Random(3)
    some = lambda n: "".join(draw.choices("0123456789", k=n))
    around = lambda part: f"{' '.join(draw.choices(WORDS, k=8))} {part} {' '.join(draw.choices(WORDS, k=8))}"
    parts = [lambda: f"+1 ({some(3)}) {some(3)}-{some(4)}", lambda: f"{draw.choice(WORDS[:2])}.{some(2)}@mail{some(1)}.example.org",
             lambda: f'token = "{some(9)}ab{some(8)}f"', lambda: f"{some(4)}-{some(2)}-{some(2)}"]
    docs = spark.createDataFrame([(i, around(parts[i % 4]())) for i in range(800)], "doc_id long, text string")
    model = personal_data.fit_span_model(docs)
    planted = ["(555) 123-4567", "555-123-4567", "ann.lee (at) mail.example.org"]
    for part in planted:
        text = around(part)
        assert [text[a:b] for a, b, _ in model.choose(text, personal_data.strict_spans(text))] == [part]
    for part in ('token = "123456789ab12345678f"', "2024-01-15"):
        assert model.choose(around(part), []) == []


def test_every_find_of_a_text_teaches_the_model(spark):
    # All names and numbers are made up for the test.
    draw = random.Random(4)
    some = lambda n: "".join(draw.choices("0123456789", k=n))
    line = lambda parts: " ".join(f"{' '.join(draw.choices(WORDS, k=8))} {part}" for part in parts)
    mails = lambda: [f"{draw.choice(WORDS[:2])}@mail.example.org" for _ in range(12)]
    texts = [line([*mails(), f"+1 ({some(3)}) {some(3)}-{some(4)}", f"{some(4)}-{some(2)}-{some(2)}", f"{some(2)}-{some(7)}-{some(1)}"])
             for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = line(["555-123-4567", "ka"])
    assert [text[a:b] for a, b, _ in personal_data.fit_span_model(docs).choose(text, [])] == ["555-123-4567"]
    finds = sum(len(personal_data.strict_spans(t)) for t in texts)
    cases = personal_data.span_examples(docs).where("personal and startswith(features, X'00')").agg({"n": "sum"}).first()[0]
    assert finds == 150 * 13 and cases == 3 * 150 * 12


def test_neighbouring_numbers_are_proposed_one_by_one():
    text = "555-123-4567 555-765-4321"
    found = {text[a:b] for a, b, _ in personal_data.proposals(text)}
    assert {"555-123-4567", "555-765-4321"} <= found


def test_repetition_rules(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.repetition_report(docs).collect()}
    assert rows[0].kept and not rows[25].kept and not rows[26].kept and rows[0].n_words == len(words(texts[0][1]))
    assert quality_rules.drop_repetitive(docs).columns == docs.columns
    lines = docs.sparkSession.createDataFrame([(1, "a b c\nx\na b c\n\n")], "doc_id long, text string")
    row = quality_rules.repetition_report(lines).first()
    assert (row.n_dup_lines, row.n_repeat_words, row.word_chars) == (1, 6, 7)


def test_packing_is_gapless_and_places_every_piece(docs, texts):
    rows = packing.pack_documents(docs, size=256).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert len({(r.doc_id, r.piece) for r in rows if r.doc_id not in (None, 22)}) == sum(r.doc_id not in (None, 22) for r in rows)
    assert {r.doc_id for r in rows} == {i for i, _ in texts}


def test_plan_finds_full_sequences():
    assert packing.plan_sequences({6: 2, 4: 1, 3: 1, 1: 1}, 10) == [([6, 4], 1), ([6, 3, 1], 1)]


def test_thousands_of_tiny_pieces_fill_their_sequences(spark):
    docs = spark.range(10_000).selectExpr("id doc_id", "cast(null as string) text")
    rows = packing.pack_documents(docs).groupBy("sequence_id").count().orderBy("sequence_id").collect()
    assert [r["count"] for r in rows] == [4096, 4096, 1808]
    plan = packing.plan_sequences({3000: 1, 2: 400, 3: 99, 1: 1}, 4096)
    assert [(sum(filling), times) for filling, times in plan] == [(4096, 1), (2, 1)]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=40) + ["nastyword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = toxic").count() >= 0.95 * scored.count() > 0
    none = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("toxic = 0")))
    assert none.where("score > 0").isEmpty() and none.count() == 902


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1", "x://example.org/en/17?q", "http://b.org/", "http://b.org", "http://m.com/de/x",
            "https://casino-win.net/a", "nothing", None, "http://a b.org/x", "http://a.net/casino-win.html", "http://xorg/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_addresses(pages, url_rules.rule_table(spark)).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/", None, None, None, "org/", None, None]
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow", "block", "block"] + ["allow"] * 5


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/b/c.py", "x"), (3, "r/a/COPYING", "GNU General Public License\n Version 3, 29 June 2007"),
            (4, "z/q", None), (5, None, "Licensed under the Apache License, Version 2.0"), (6, "r/d.py", "")]
    found = licenses.scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string"))
    assert {r.file_id: (r.licence, r.source) for r in found.collect()} == {
        1: ("MIT", "r/LICENSE"), 2: ("GPL-3.0-only", "r/a"), 3: ("GPL-3.0-only", "r/a/COPYING"),
        4: (None, None), 5: ("Apache-2.0", None), 6: ("MIT", "r")}


def test_linked_and_wrapped_licence_notices(spark):
    header = """# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{1} either version {2} of the License, or
# (at your option) any later version.
#
# It comes without any warranty.
"""
    texts = ["<p>Pages.</p><p>Licensed under <a href='x'>CC BY-SA 4.0</a></p>", header.format(":", ",", 3), header.format(";", ";", 2).replace("\n", "\r\n"),
             "kan lo\nReleased under the MIT License\n" + " ".join(WORDS), "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble"]
    found = licenses.scan_licences(spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "file_id long, path string, text string"))
    assert [r.licence for r in found.orderBy("file_id").collect()] == ["CC-BY-SA-4.0", "GPL-3.0-or-later", "GPL-2.0-or-later", "MIT", "GPL-3.0-only"]


@pytest.mark.parametrize(("text", "licence"), [
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 Unported License", "CC-BY-ND-3.0"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0-only"),
    ("SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: Zlib", None),
    ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0-only"),
    ("This work is licensed under the GNU Affero General Public License, version 1", None),
    ("Licensed under the Apache License, Version 1.1", None), ("Released under the MIT License.", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"),
    ("Copyright 2020 Ann\n\n" + licenses.MIT_TERMS, "MIT"), ("Released under the Foo License.", None), ("No licence is given for this text.", None)])
def test_licence_of_a_notice(spark, text, licence):
    files = spark.createDataFrame([(1, "a/LICENSE", text)], "file_id long, path string, text string")
    assert licenses.scan_licences(files).first().licence == licence


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    model = personal_data.fit_span_model(none)
    for result in (repeated_strings.remove_repeated_strings(none), relative_parsing.parse_against_corpus(none),
                   near_duplicates.keep_one_per_class(none), packing.pack_documents(none), quality_rules.drop_repetitive(none),
                   personal_data.redact_documents(none, model), benchmark_overlap.drop_contaminated(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert result.isEmpty()
