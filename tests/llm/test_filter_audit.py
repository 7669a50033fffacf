"""Filter interactions against removing documents filter by filter. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from panelkit.llm.filter_audit import TextTrie, failed_filters, filter_interactions


def plain_failures(rows) -> dict[int, str]:
    """The letters of the filters that each row fails, by its place."""
    failed = {}
    for k, (doc_id, _, text) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[k] = "".join(letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows)}.items() if fails)
    return failed


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(3)
    text = lambda n, pool: " ".join(f"wörd{draw.randrange(pool)}" for _ in range(n))
    head = text(40, 900)
    texts = [text(n, pool) + end for n in (20, 210, 400) for pool in (30, 5000) for end in ("", " A&B", " LOUD" * 90)]
    texts += [f"{head} {text(3, 50)}" for _ in range(40)] + [None, "", "", " ", text(30_000, 90_000)]
    rows = [(i, draw.choice(["web", "news", None]), t) for i, t in enumerate(texts + texts[::2] + texts[:5] * 3)]
    draw.shuffle(rows)
    return rows + [rows[0], (None, "web", texts[0]), (None, "", None)]


@pytest.mark.parametrize("memory", [32 << 20, 3000])
def test_failures(spark, rows, memory):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, failed int").repartition(3)
    got = failed_filters(docs, range_bytes=20_000, memory_bytes=memory).collect()
    want = [(rows[k][0], rows[k][1] or "", sum(1 << "ABCDE".index(x) for x in letters)) for k, letters in plain_failures(rows).items()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_interactions(spark, rows):
    draw = random.Random(4)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 60, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(
        failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    good, toxic = ({i for i, *marks in labels if marks[side] == 1} for side in (0, 1))
    failed, want, shapley = plain_failures(rows), {}, {}
    for part in {r[1] or "" for r in rows}:
        own = [k for k in failed if (rows[k][1] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), sum(letter in failed[k] for k in own) - len(gone),
                                           sum(failed[k] == letter for k in own), sum(rows[k][0] in good for k in gone),
                                           sum(rows[k][0] in toxic for k in gone))
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert filter_interactions(failed_filters(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_keeps_every_text():
    draw, trie, want = random.Random(1), TextTrie(), {}
    for i in range(3000):
        text = bytes(draw.choice(b"ab") for _ in range(draw.randrange(12)))
        end = trie.end_of(text)
        end.entry = (end.entry or 0) + 1
        want[text] = want.get(text, 0) + 1
    assert dict(trie.entries()) == want
