"""Near words, forms and roots against comparing every word with every other. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelkit.llm.spelling_variants import one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_scan_finds_every_pair(letters):
    draw = random.Random(1)
    for size in (0, 1, 2, 5, 30) * 40:
        words = sorted({"".join(draw.choice(letters) for _ in range(draw.randrange(1, 8))) for _ in range(size)})
        assert sorted(one_edit_pairs(words)) == [(i, k) for i, a in enumerate(words) for k, b in enumerate(words)
                                                 if i < k and one_edit(a, b)]


@pytest.mark.parametrize("longest_list", [50_000, 4])
def test_spelling_variants(spark, longest_list):
    draw = random.Random(2)
    base = ["".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(25)]
    words = base + [w[:k] + draw.choice("abcÿ") + w[k + draw.randrange(2):] for w in base for k in (0, 3, len(w))]
    texts = [f"{w.replace('a', 'A')}{draw.choice([' ', '-', '1', 'Ω', 'ß ', '\n'])}" * draw.choice([1, 4, 5, 30, 160, 900]) for w in words]
    texts += [None, "", "x" * 9000, "short words do not count " * 9]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, want = {}, []
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        want.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    assert any(forms[w] and forms[forms[w]] for w in counts)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    assert sorted(map(tuple, spelling_variants(docs, longest_list=longest_list).collect())) == sorted(want)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)
