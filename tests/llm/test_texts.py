"""Fingerprints, languages, scores, URLs, pages and licences.  All texts and pages are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparktally.llm.digest import digest, digests_with_neighbours, likeness
from sparktally.llm.language import fit_languages, identify_languages, keep_accepted
from sparktally.llm.licenses import RULES, _row as scan_row
from sparktally.llm.licenses import detections, scan_licences
from sparktally.llm.main_text import extract_main_text, main_text
from sparktally.llm.suffix_tree import score_texts
from sparktally.llm.url_filter import judge_urls

SYLLABLES = {"aa": ["tha", "ing", "ver", "on"], "bb": ["éla", "çou", "ère", "un"]}


def prose(lang, seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(lang, i), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(60, None, "aa"), (61, "", "bb"), (62, "12 !?", "aa"), (63, rows[3][1], None), (64, "ab", "aa")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_digests_follow_the_next_document(docs):
    order = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in digests_with_neighbours(docs).collect()}
    assert len(got) == len(order)
    for i, (key, text) in enumerate(order):
        following, cut = order[(i + 1) % len(order)][1], len(text) // 2
        edited = (text[:len(text) - cut] + following[:cut]).encode()
        r = got[key]
        assert (r.n_chars, r.edited_sha256, r.fingerprint) == (len(text), hashlib.sha256(edited).hexdigest(), digest(text.encode()))
        assert r.near_next == likeness(r.fingerprint, digest(following.encode()))
    assert digests_with_neighbours(docs.limit(0)).count() == 0


def test_likeness_orders_edits():
    text = prose("aa", 1, 400)
    small, large, other = text.replace("thaing", "x", 1), text[:len(text) // 2] + prose("bb", 2, 200), prose("bb", 3, 400)
    near = [likeness(digest(text.encode()), digest(t.encode())) for t in (text, small, large, other)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[3] < 0.3
    assert likeness(digest(b""), digest(text.encode())) == 0


def test_languages_of_held_out_texts(docs, spark):
    model = fit_languages(docs.where("doc_id % 5 > 0"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and got[i].accepted and 0 < got[i].score <= 1 for i in range(60))
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (60, 61, 62))
    kept = keep_accepted(docs.selectExpr("*", "1 AS letters"), model)
    assert kept.columns == ["doc_id", "text", "lang", "letters"] and kept.where("doc_id IN (60, 61, 62)").count() == 0
    empty = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def test_texts_in_unknown_languages_are_rejected(docs, spark):
    model = fit_languages(docs.where("doc_id % 5 > 0"))
    unknown = [" ".join(["gruk", "wolmop", "kufbi", "yjuk", "dwopp"] * n) for n in (4, 20, 2000)] + ["слово за слово " * 20]
    mixed = docs.where("doc_id < 60").unionByName(spark.createDataFrame([(100 + i, t, None) for i, t in enumerate(unknown)], docs.schema))
    assert {r.doc_id for r in identify_languages(mixed, model).where("not accepted").collect()} == {100, 101, 102, 103}
    assert sorted(r.doc_id for r in keep_accepted(mixed, model).collect()) == list(range(60))
    long = spark.createDataFrame([(0, prose("aa", 99, 20000), None)], docs.schema)  # longer than every labelled text
    assert identify_languages(long, model).first().accepted


def test_scores_against_counting(docs):
    learn = F.expr("doc_id % 4 > 0")

    def tokens(text):
        return [*(text or "").lower().split(), "\n"]
    counts = Counter(t for r in docs.where(learn).collect() for t in tokens(r.text))
    n = sum(counts.values())
    for r in score_texts(docs, learn).join(docs, "doc_id").collect():
        expected = [math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens(r.text)]
        assert r.base_score == pytest.approx(sum(expected))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(expected), sum(counts[t] > 0 for t in tokens(r.text)), n)
        assert r.score < 0
    assert score_texts(docs.limit(0), learn).count() == 0


def test_urls_by_rule_and_by_model(spark):
    urls = [f"https://good{i}.example.net/en/read{i}" for i in range(80)] + [f"http://spam-{i}.example.net/buy-now/{i}" for i in range(80)]
    odd = ["http://A.Example.NET/en/x?q#f", "no scheme", None, "x://net", "https://good7.example.org/en/read5", "http://spam-7.example.org/buy-now/5"]
    pages = spark.createDataFrame(list(enumerate(odd + urls)), "page_id int, url string")
    got = {r.page_id: r for r in judge_urls(pages, [("net", "/", "block"), ("example.net", "/en/", "allow")]).collect()}
    assert len(got) == 166
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (1, 2, 3)] == [("", "", None), ("", "", None), ("net", "", None)]
    assert (got[4].rule, got[4].verdict, got[5].verdict) == (None, "allow", "block")


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>a("<p>")</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="ad">Buy this thing now, it is very good and cheap.</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
    line that is long enough to be an article's text.<br><p>Short.</article><div id="cookie-notice"><p>We use cookies on this page.</p></div>
    <section class="comments"><p>A long comment by some reader of this page, which isn't text.</p></section><footer>End</footer></body></html>"""
    expected = "Title & more First bold line that is long enough to be an article's text. Short."
    assert main_text(page) == expected
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id int, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_main_text(frame).collect()} == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


def test_licences(spark):
    assert len(RULES) > 200
    assert [d[2] for d in detections("licensed under the apache license version 2 0 and the bsd 3 clause")] == ["apache-2.0", "bsd-3-clause"]
    texts = ["Under the GNU General-Public License; é MIT\nlicense. mit licenses", "permit license", None, "CC-BY 4.0 cc by"]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (11, 2, 2, 7, "gpl,mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, None, "", 0.0)
    assert (got[2].n_words, got[3].n_base, got[3].labels) == (0, 2, "cc-by,cc-by-4.0")


def test_licences_do_not_depend_on_neighbouring_texts(spark):
    texts = spark.createDataFrame([(0, "end"), (1, "CC BY 4.0"), (2, "x")], "doc_id int, text string").coalesce(1)
    got = {r.doc_id: (r.n_base, r.first_word, r.labels) for r in scan_licences(texts).collect()}
    assert got == {0: (0, None, ""), 1: (1, 0, "cc-by,cc-by-4.0"), 2: (0, None, "")}


@pytest.mark.parametrize(("notice", "labels"), [
    ("SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}), ("SPDX-License-Identifier: GPL-2.0-only", {"gpl-2.0"}),
    ("SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT)", {"gpl-2.0", "mit"}), ("# SPDX-License-Identifier: ISC AND Zlib", {"isc", "zlib"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"mpl-2.0"}), ("Mozilla Public License, v. 2.0", {"mpl-2.0"}),
    ("it is GPLv3 code", {"gpl-3.0"}), ("Released under the MIT", {"mit"}), ("license = 'BSD-3-Clause'", {"bsd-3-clause"}),
    ("Altered source versions must be plainly marked as such", {"zlib"}), ("http://www.apache.org/licenses/LICENSE-2.0", {"apache-2.0"}),
    ("She studied at MIT and wrote Ruby, JSON and Python 2.0 code for Intel", set()), ("", set()),
])
def test_common_licence_notices(notice, labels):
    assert {d[2] for d in detections(" ".join(re.findall("[a-z0-9]+", notice.lower())))} == labels


LONG = "A long paragraph of the article that says one thing after another, without any link, until the line is full of text."


@pytest.mark.parametrize(("body", "expected"), [
    (f'<div class="content-sidebar-wrap"><main><p>{LONG}</p></main><div class="sidebar"><p>{LONG} Not this.</p></div></div>', LONG),
    (f'<div class="site has-sidebar"><article><p>{LONG}</p></article></div>', LONG),
    (f'<div class="content-sidebar-wrap"><article><p>{LONG}</p></article><div class="comments"><article>{LONG} Not this.</article></div></div>', LONG),
    (f'<div class="nav-layout"><div class="menu"><a href=x>Home</a></div><p>{LONG}</p></div>', LONG),
    (f'<div id="post"><p>{LONG}</p><p>{LONG}</p><ul><li>One<li>Two</ul><blockquote>So.</blockquote><table><tr><td>3</table><p>{LONG}</p></div>',
     f"{LONG} {LONG} One Two So. 3 {LONG}"),
    (f'<div id="post"><section><p>{LONG}</p></section><section><p>Short.</p></section><section><p>{LONG}</p></section></div>', f"{LONG} Short. {LONG}"),
    (f'<div id="top"><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div><div id="post"><p>{LONG}</p><p>{LONG}</p></div>', f"{LONG} {LONG}"),
    (f'<div id="post"><p>{LONG}</p></div><div id="comments"><p>{LONG} Not this.</p><p>{LONG} Nor this.</p></div>', LONG),
])
def test_main_text_of_ordinary_layouts(body, expected):
    assert main_text(f"<html><body>{body}</body></html>") == expected


def test_very_long_rows_of_notices_and_unclosed_tags():
    text = "x licensed under the MIT license " * 30_000  # quadratic time would need minutes
    n_base, first, last, base, labels, _, spans = scan_row(" ".join(re.findall("[a-z]+", text.lower())))
    assert (n_base, first, last, base, labels, len(spans)) == (30_000, 4, 6 * 30_000 - 2, "mit", "mit", 30_000)
    assert (spans[-1]["first"], spans[-1]["last"]) == (6 * 30_000 - 5, 6 * 30_000 - 1)
    words = main_text("<body>" + f"<div>{LONG} <b>x</b> " * 30_000 + "</p></i>" * 30_000).split()
    assert len(words) == 30_000 * (len(LONG.split()) + 1)
