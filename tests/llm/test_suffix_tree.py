"""The suffix tree against a plain one in Python.  All texts are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparktally.llm import suffix_tree
from sparktally.llm.suffix_tree import DEPTH, count_items, gram_chances, score_texts

SCHEMA = "doc_id bigint, text string"


class PlainTree:
    """Counts of the bytes after every context, and scores by recursion over ever shorter contexts."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for before, byte in self.steps(text):
                for length in range(DEPTH + 1):
                    self.after[before[DEPTH - length:]][byte] += 1

    @staticmethod
    def steps(text):
        data = b"\n" * DEPTH + " ".join((text or "").lower().split()).encode() + b"\n"
        return [(data[i - DEPTH:i], data[i]) for i in range(DEPTH, len(data))]

    def is_state(self, context):
        own, usual = self.after.get(context, {}), self.after.get(context[1:], {})
        seen, seen_shorter = sum(own.values()), sum(usual.values())
        if seen < suffix_tree.LEAST:
            return False
        return sum(n / seen * math.log(n / seen * seen_shorter / usual[b]) for b, n in own.items()) >= suffix_tree.DIVERGENCE

    def chance(self, context, byte):
        shorter = self.chance(context[1:], byte) if context else 1 / 256
        if context and not self.is_state(context):
            return shorter
        own = self.after.get(context, Counter())
        return (own[byte] + len(own) * shorter) / (sum(own.values()) + len(own))

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def prose(seed, n=80, parts=("tha", "ing", "ver", "on", "é", "ça", "B")):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(n))


@pytest.mark.parametrize("frequent", [suffix_tree.FREQUENT, 0.01, 2.0])
def test_scores_equal_a_plain_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)  # all, some and none of the items are sent to the tasks
    texts = [prose(i) for i in range(30)]
    odd = [None, "", " \t\n", "unseen wörds 漢字", texts[0], texts[0], "thaing" * 3000]
    docs = spark.createDataFrame([*enumerate(texts + odd), (None, "tha ing")], SCHEMA).selectExpr("*", "1 AS item", "'x' AS score", "2 AS uses")
    plain = PlainTree(texts)
    got = score_texts(docs, F.col("doc_id") < len(texts)).collect()
    assert len(got) == len(texts) + len(odd) + 1
    for r in got:
        text = "tha ing" if r.doc_id is None else (texts + odd)[r.doc_id]
        assert r.score == pytest.approx(plain.score(text), rel=1e-9)
        assert r.n_tokens == len((text or "").split()) + 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, None)], SCHEMA)
    got = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert (got[0].n_tokens, got[0].n_known, got[0].train_tokens, got[0].base_score) == (3, 0, 0, 0)
    assert got[0].score == pytest.approx(4 * math.log10(1 / 256))
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_larger_corpus_keeps_more_states_and_predicts_better(spark):
    pick = random.Random(5)
    parts = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(150)]
    docs = spark.createDataFrame([(i, prose(i, 200, parts)) for i in range(510)], SCHEMA)
    states, scores = [], []
    for size in (125, 500):
        learn = F.col("doc_id") < size
        states.append(gram_chances(count_items(docs, learn).where("item >= 0")).agg(F.sum("states")).first()[0])
        scores.append(score_texts(docs, learn).where("doc_id >= 500").agg(F.sum("score")).first()[0])
    assert states[0] < states[1] and scores[0] < scores[1]
