"""Language identification by nearest centroid.

A text is a vector of hashed byte pairs and triplets, weighted by TF-IDF and normalised.  Each
language has several centroids, found by clustering labelled texts, because one language is
written in several ways.  The closest centroid by cosine names the language.  A text that is
further from every centroid than nearly all labelled texts of its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.stored import stored
from sparktally.llm.words import LOWER, blocks

BUCKETS = 4096
CENTROIDS = 4
SAMPLE = 1000  # labelled texts per language that the model is fitted on, chosen by a hash of the text
REJECTED = 0.002  # share of a language's labelled texts further away than its limit
MARGIN = 0.8  # the limit is lowered to this part, so that only clearly foreign texts are rejected
LENGTHS = 26  # length classes: powers of two of the text's n-grams
ENOUGH = 20  # labelled texts that a limit is taken from; a class with fewer borrows the next shorter ones

_SYMBOL = LOWER.copy()
_SYMBOL[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray  # inverse document frequencies
    limits: np.ndarray  # smallest accepted cosine by length class


def _vectors(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Damped n-gram counts of some texts at a time, and how many n-grams each has."""
    for block in blocks(texts, max_texts=256):
        symbols = _SYMBOL[block.data].astype(np.uint32)
        ends = np.zeros(len(symbols) + 1, bool)
        ends[block.offsets] = True
        owner = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
        counts = np.zeros((len(block.offsets) - 1) * BUCKETS)
        for n in (2, 3):
            size = max(len(symbols) - n + 1, 0)
            parts = [symbols[i:i + size] for i in range(n)]
            inside = ~np.logical_or.reduce([ends[i:i + size] for i in range(1, n)]) & ~np.logical_and.reduce([p == 32 for p in parts])
            bucket = sum((p * np.uint32(f) for p, f in zip(parts, (2654435761, 2246822519, 3266489917), strict=False)), np.uint32(n)) >> np.uint32(20)
            counts += np.bincount(owner[:size][inside] * BUCKETS + bucket[inside], minlength=len(counts))
        counts = counts.reshape(-1, BUCKETS)
        yield block.rows, np.log1p(counts), counts.sum(axis=1)


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _length_class(n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(n + 1).astype(int), LENGTHS - 1)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fits the model on at most ``SAMPLE`` different texts per language; rows without text or label are left out.

    Texts with the lowest hashes are taken.  Each language's texts are counted first, so that only
    about twice as many as are wanted leave their task, however many there are.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))  # a row for each language, as in the model
    low = F.col("hash") / 2.0**64 + 0.5 <= 2 * SAMPLE / F.col("texts")
    rows = rows.join(F.broadcast(sizes), "lang").where(low).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = rows.withColumn("place", place).where(F.col("place") <= SAMPLE).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, v, n in _vectors(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array([x.tobytes() for x in v.astype(np.float32)], pa.binary()), pa.array(n.astype(np.int64))],
                    ["lang", "vector", "n"])

    sample = stored(sample.mapInArrow(vectors, "lang string, vector binary, n bigint"), "languages")

    def matrix(group: pd.DataFrame) -> np.ndarray:
        return np.stack([np.frombuffer(v, np.float32) for v in group.vector])

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(group)], "df": [(matrix(group) > 0).sum(axis=0).astype(np.float32).tobytes()]})

    found = sample.groupBy("lang").applyInPandas(frequencies, "n bigint, df binary").collect()  # one row a language
    if not found:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.full(LENGTHS, -1.0))
    weights = np.log((1 + sum(r.n for r in found)) / (1 + sum(np.frombuffer(r.df, np.float32) for r in found))) + 0.1

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        points = _normalised(matrix(group) * weights)
        centres = points[[0]]
        while len(centres) < min(CENTROIDS, len(points)):  # the point furthest from all centres so far
            centres = np.vstack([centres, points[np.argmin((points @ centres.T).max(axis=1))]])
        for _ in range(20):
            nearest = np.argmax(points @ centres.T, axis=1)
            centres = _normalised(np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
        close, kind = (points @ centres.T).max(axis=1), _length_class(group.n.to_numpy())
        limits = [1.0] * LENGTHS  # 1: no labelled text is that short
        for i in range(kind.min(), LENGTHS):
            shortest = np.sort(kind[kind <= i])[-ENOUGH:][0]
            limits[i] = MARGIN * float(np.quantile(close[(kind >= shortest) & (kind <= i)], REJECTED))
        return pd.DataFrame({"lang": group.lang.iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "limits": [limits] * len(centres)})

    centres = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre binary, limits array<double>").orderBy("lang", "centre").collect()
    return LanguageModel([r.lang for r in centres], np.stack([np.frombuffer(r.centre, np.float32) for r in centres]), weights,
                         _limits(np.min([r.limits for r in centres], axis=0)))


def _limits(found: np.ndarray) -> np.ndarray:
    """Limits that never rise towards shorter texts, which are further away; below the shortest labelled text its limit holds."""
    known = int(np.argmax(found < 1.0))
    return np.concatenate([np.full(known, found[known:].min()), np.minimum.accumulate(found[known:][::-1])[::-1]])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  Null texts, texts without a
    letter and all texts when the model knows no language are ``und`` with score 0, and rejected.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), letters.alias("letters")).mapInArrow(
        _predictor(model), f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose language the model accepts."""
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    place, predict = docs.columns.index(text_col), _predictor(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pa.array(range(batch.num_rows), pa.int64())
            asked = pa.RecordBatch.from_arrays([row, batch.column(place), batch.column(batch.num_columns - 1)], ["row", "text", "letters"])
            rows = [out.column(0).filter(out.column(3)) for out in predict(iter([asked]))]
            yield batch.select(range(batch.num_columns - 1)).take(pa.concat_arrays(rows) if rows else row)

    unused = "_" * (1 + max(map(len, docs.columns)))
    return docs.withColumn(unused, letters).mapInArrow(keep, docs.schema)


def _predictor(model: LanguageModel):
    """For batches of key, text and whether it has a letter: key, language, score and acceptance."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, v, n in _vectors(batch.column(1)):
                known = batch.column(2)[part].to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                close = np.zeros((len(v), 1)) if not model.languages else _normalised(v * model.weights) @ model.centroids.T
                best = close.argmax(axis=1)
                score = np.where(known, np.clip(close[np.arange(len(v)), best], 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array([model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                     pa.array(score), pa.array(known & (score >= model.limits[_length_class(n)]))],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return predict
