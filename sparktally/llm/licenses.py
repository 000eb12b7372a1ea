"""Licences named in texts, by ordered signature rules.

A rule is a regular expression over a text's words, with a label, a confidence and a keyword; a text
without the keyword never meets the expression.  There are rules for SPDX identifiers, names, file
headers and sentences of the licences' texts; words that lead to a name raise the confidence.
Where a detection lies inside another one, the longer one stands, and of equal ones the earlier rule.
Fixed base phrases are always reported as well, wherever their words stand consecutively.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.licence_rules import IDENTIFIERS, LABELS, NAMES, PLAIN, SENTENCES
from sparktally.llm.words import LOWER, blocks, word_spans

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NAMED = 0.6  # confidence of a licence's bare name
COMMON = frozenset("license licence public general software source the this terms under".split())


class Rule(NamedTuple):
    keyword: str
    pattern: re.Pattern[str]
    label: str
    confidence: float
    led: bool  # counts only after one of LEADS


def _words(written: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", written.lower()))


def _rule(written: str, label: str, confidence: float, led: bool = False) -> Rule:
    """A rule for some words; texts have a space before and after each word."""
    words = _words(written)
    certain = [w for w in words.split() if w != "version" and not re.fullmatch(r"v?[0-9]+", w)]
    pattern = re.sub(r" (?:v|version )(?=[0-9])", " (?:v ?|version )?", f" {words}")
    return Rule(f" {max(certain, key=lambda w: (w not in COMMON, len(w)))} ", re.compile(pattern + "(?= )"), label, confidence, led)


_IDENTIFIER = "(?:" + "|".join(sorted(map(_words, IDENTIFIERS), key=len, reverse=True)) + ")"
# Words before a name that make it a notice, in order of priority, with their confidence.  An SPDX expression may have other licences between.
LEADS = [(re.compile(f"(?<![^ ])(?:{lead})$"), confidence) for lead, confidence in {
    f"spdx license identifier (?P<others>(?:{_IDENTIFIER} (?:with (?:[a-z0-9]+ ){{1,5}}?)?(?:or|and) )*)": 1.0,
    "(?:re)?licensed under (?:the )?(?:terms of )?(?:the )?": 0.95,
    "(?:released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?": 0.9,
    "(?:under|subject to) the terms (?:and conditions )?of the ": 0.9,
    "this (?:work|file|text|program|software|library) is (?:covered by|under) (?:the |a )?": 0.9,
    "licen[cs]e ": 0.8,
    "see (?:the )?": 0.7,
}.items()]
LEAD_CHARS = 200

RULES = [_rule(sentence, label, confidence) for (label, confidence), sentences in SENTENCES.items() for sentence in sentences]
RULES += [_rule(name, label, NAMED) for label, names in NAMES.items() for name in names]
RULES += [_rule(name, LABELS[name], NAMED, name in PLAIN) for name in IDENTIFIERS]
_BY_KEYWORD: dict[str, list[tuple[int, Rule]]] = {}
for _order, _each in enumerate(RULES):
    _BY_KEYWORD.setdefault(_each.keyword, []).append((_order, _each))
BASE_PATTERNS = [(re.compile(f" {phrase}(?= )"), label) for phrase, label in BASE.items()]

SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def detections(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of all licences in a text of lower-case words with single spaces."""
    padded, found = f" {text} ", []
    for keyword, rules in _BY_KEYWORD.items():
        if keyword in padded:
            for order, rule in rules:
                for m in rule.pattern.finditer(padded):
                    start, confidence, led = _led(text, m.start(), rule.confidence)
                    if led or not rule.led:
                        found.append((start, m.end() - 1, order, rule.label, confidence))
    kept, reach = [], -1
    for start, end, _, label, confidence in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        if end > reach:  # not inside an earlier one
            kept.append((start, end, label, confidence))
            reach = end
    return kept


def _led(text: str, start: int, confidence: float) -> tuple[int, float, bool]:
    """Start and confidence of a detection with the words that lead to it, and whether there are any."""
    before = text[max(0, start - LEAD_CHARS):start]
    for pattern, led in LEADS:
        m = pattern.search(before)
        if m:
            between = m.groupdict().get("others")  # these are detections of their own
            return start if between else start - len(before) + m.start(), max(confidence, led), True
    return start, confidence, False


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans`` for every row.

    ``n_base`` counts the places of base phrases and ``first_word`` and ``last_word`` are their smallest
    and largest start, in words from 0.  ``labels`` has the rules' labels too, ``spans`` the places of the
    rules' detections, and ``score`` is the largest confidence.  Texts without any, null and empty ones
    included, have empty labels, null places and score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
               "score double, spans array<struct<first:bigint,last:bigint,label:string>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())]))
    for batch in batches:
        for block in blocks(batch.column(1)):
            _, _, first = word_spans(block, SEPARATORS)
            plain = np.where(SEPARATORS[block.data], np.uint8(32), LOWER[block.data]).tobytes()
            rows = [_row(plain[start:end].decode()) for start, end in pairwise(block.offsets)]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), spans_type]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.rows], pa.array(np.diff(first)), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])


def _row(text: str) -> tuple:
    text = re.sub("  +", " ", text).strip(" ")
    found = detections(text)
    padded = f" {text} "
    base = [(m.start(), label) for pattern, label in BASE_PATTERNS for m in pattern.finditer(padded)]
    spaces = array("q", (m.start() for m in re.finditer(" ", padded))) if base or found else array("q")  # word i follows space i

    def word(place: int) -> int:
        """How many words start before a place of ``text``."""
        return bisect_left(spaces, place + 1) - 1

    labels, places = sorted({label for _, label in base}), [bisect_left(spaces, at) for at, _ in base]
    return (len(base), min(places, default=None), max(places, default=None), ",".join(labels), ",".join(sorted({*labels, *(d[2] for d in found)})),
            max([0.6 if base else 0.0, *(d[3] for d in found)]), [{"first": word(a), "last": word(b), "label": label} for a, b, label, _ in found])
