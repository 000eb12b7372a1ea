"""Spelling variants against comparing all words.  All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from sparktally.llm import spelling
from tests.conftest import rows


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts, min_chars, ratio):
    counts = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= min_chars}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted(((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=repr)


@pytest.mark.parametrize(("max_bits", "probes"), [(1 << 28, 1 << 19), (1 << 15, 7)])
def test_variants_equal_brute_force(spark, monkeypatch, max_bits, probes):
    monkeypatch.setattr(spelling, "MAX_BITS", max_bits)
    monkeypatch.setattr(spelling, "PROBES", probes)
    pick = random.Random(3)
    base = ["".join(pick.choices("abéÿ", k=pick.randint(4, 7))) for _ in range(40)]
    words = [w for w in base for _ in range(pick.choice([1, 2, 3, 30, 200]))]
    for w in base * 3:
        at = pick.randrange(len(w))
        words += [w[:at] + pick.choice(["", "b", "É", "x" + w[at]]) + w[at + 1:]] * pick.choice([1, 2, 4])
    long = "ab" * 100
    words += ["aaaaa", "aaaa"] * 2 + [long] * 30 + [long[:-1], long[:50] + "c" + long[51:]] * 2 + ["Straße", "STRAßE", "×÷×÷×"] * 3
    pick.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 !?", "日本abcd日本abcd", "abcdé\nabcdé"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert rows(spelling.spelling_variants(frame, min_chars=4, ratio=3)) == expected(texts, 4, 3)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0
