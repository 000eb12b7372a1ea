"""URL filter: rules for known hosts, and two character language models for all other URLs.

URLs that a rule allows or blocks are the examples.  A smoothed variable-order Markov model is
learned from each kind.  A URL's log-likelihood under the first less that under the second, divided
by its length, is its score; the limit between allow and block is the one that best separates a
fifth of the examples, which the models do not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.markov import SuffixTree, count_grams, fit_suffix_tree, text_scores
from sparktally.llm.words import blocks

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEPS = 400  # scores are compared on a grid from -2 to 2
Rule = tuple[str, str, str]  # host, start of the path, allow or block


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the URL's, as a struct, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row.

    The verdict is the rule's, else the models'.  ``score`` is null where a rule decided.  Null URLs
    are judged as empty ones; if the rules give no examples of both kinds, the models allow everything.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("by", matching_rule(F.col("host"), F.col("path"), rules))
    examples = rows.where("by is not null").select("url", F.col("by.verdict").alias("kind"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held"))
    models = {kind: fit_suffix_tree(examples.where((F.col("kind") == kind) & ~F.col("held")).select("url")
                                    .mapInArrow(count_grams, "item bigint, n bigint")
                                    .groupBy("item").agg(F.sum("n").alias("n"))) for kind in ("allow", "block")}
    limit = _limit(examples.where("held"), models)
    kind = rows.schema["page_id"].dataType.simpleString()
    scored = rows.select("page_id", "host", "path", "by.rule", "by.verdict", "url").mapInArrow(
        _ratios(models, 5), f"page_id {kind}, host string, path string, rule string, verdict string, score double")
    judged = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"),
                         F.when(F.col("verdict").isNull(), F.col("score")).alias("score"))


def _ratios(models: dict[str, SuffixTree], column: int):
    """Replaces the column of URLs, the last one, by their length-normalised log-likelihood differences."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch.column(column)):
                allow, block_ = (text_scores(models[k], block) for k in ("allow", "block"))
                scores.append((allow - block_) / (np.diff(block.offsets) + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:column], pa.array(np.concatenate(scores))],
                                             [*batch.schema.names[:column], "score"])

    return compare


def _limit(held: DataFrame, models: dict[str, SuffixTree]) -> float:
    """The score that separates held-out examples with the least sum of both error rates."""
    step = F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), F.floor((F.col("score") + 2) * STEPS / 4)))
    counts = np.zeros((2, STEPS))
    for kind, at, n in (held.select("kind", "url").mapInArrow(_ratios(models, 1), "kind string, score double")
                        .groupBy("kind", step.alias("at")).count().collect()):  # at most 2 * STEPS rows
        counts[int(kind == "allow"), at] = n
    if not counts.sum(axis=1).all():
        return float("-inf")
    shares = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    errors = shares[1] + 1 - shares[0]  # allowed ones below, blocked ones above
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float((best[len(best) // 2] + 1) * 4 / STEPS - 2)
