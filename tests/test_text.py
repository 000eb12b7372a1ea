"""Word counts and indexes: the worked index example, file naming and tokenizer differences."""

import collections
import re

from sparktally.operators import text
from tests.conftest import rows

EXAMPLE = [("0", "it is what it is"), ("1", "what is it"), ("2", "it is a banana")]


def files(spark, items):
    return spark.createDataFrame(items, "path string, body string")


def test_worked_index_example(spark):
    tf = text.term_frequency(files(spark, EXAMPLE))
    index = {r.word: r.docs for r in text.inverted_index(tf).collect()}
    assert index == {"a": ["2"], "banana": ["2"], "is": ["0", "1", "2"], "it": ["0", "1", "2"], "what": ["0", "1"]}
    freq = {r.word: [(p.doc, p.n) for p in r.postings] for r in text.inverted_index_freq(tf).collect()}
    assert freq["is"] == [("0", 2), ("1", 1), ("2", 1)]
    assert freq["what"] == [("0", 1), ("1", 1)]
    lines = {r.word: r.line for r in text.render_postings(text.inverted_index_freq(tf)).collect()}
    assert lines["it"] == "it : {(0,2),(1,1),(2,1)}"
    plain = {r.word: r.line for r in text.render_index(text.inverted_index(tf)).collect()}
    assert plain["what"] == "what : {0,1}"


def test_shipped_files_three_lines_each(spark):
    shipped = [(f"index/{name}", "\n".join([sentence] * 3)) for name, sentence in
               [("0", EXAMPLE[0][1]), ("1.txt", EXAMPLE[1][1]), ("2", EXAMPLE[2][1])]]
    freq = {r.word: [(p.doc, p.n) for p in r.postings]
            for r in text.inverted_index_freq(text.term_frequency(files(spark, shipped))).collect()}
    assert freq["is"] == [("0", 6), ("1.txt", 3), ("2", 3)]
    assert freq["banana"] == [("2", 3)]


def test_names_merge_sort_as_text_and_empty_body(spark):
    docs = files(spark, [("a/10", "x"), ("b/2", "x"), ("c/10", "x y"), ("d/my doc+1.txt", "y"), ("e/empty", "")])
    tf = text.term_frequency(docs)
    index = {r.word: r.docs for r in text.inverted_index(tf).collect()}
    assert index["x"] == ["10", "2"]                 # '10' precedes '2'; a/10 and c/10 are one document
    assert index["y"] == ["10", "my doc+1.txt"]
    assert index[""] == ["empty"]                     # an empty body yields the empty word
    assert rows(tf.where("doc = '10'"), "word") == [("x", "10", 2), ("y", "10", 1)]
    docs_freq = {r.word: (r.n_docs, r.n) for r in text.word_doc_frequency(tf).collect()}
    assert docs_freq["x"] == (2, 3)


def test_word_counts_differ_on_spacing(spark):
    bodies = files(spark, [("p", "Hello Spark\nHello  Scala\n\n\tHello\r\n"), ("q", "")])
    ws = dict(rows(text.word_count(text.doc_lines(bodies))))
    sp = dict(rows(text.word_count_space(text.doc_lines(bodies))))
    assert ws == {"Hello": 3, "Spark": 1, "Scala": 1}
    # single space: doubled space gives '', the empty line gives '', the TAB stays in its token
    assert sp == {"Hello": 2, "Spark": 1, "Scala": 1, "": 2, "\tHello": 1}


def test_index_keeps_cr_and_tabs(spark):
    tf = text.term_frequency(files(spark, [("d", "a\tb c\r\nc ")]))
    assert sorted(r.word for r in tf.collect()) == ["a\tb", "c", "c\r"]


def test_doc_top_words(spark):
    docs = files(spark, [("x/d1", "b a b c a b d"), ("y/d2", "z"), ("z/d3", "  ")])
    got = rows(text.doc_top_words(docs, 3), "doc", "rank")
    assert got == [("d1", 1, "b", 3), ("d1", 2, "a", 2), ("d1", 3, "c", 1), ("d2", 1, "z", 1)]


def test_postings_sum_to_token_count(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "doc_files.parquet"))
    tf = text.term_frequency(docs)
    total = text.index_tokens(docs).count()
    assert text.word_doc_frequency(tf).agg({"n": "sum"}).first()[0] == total
    brute = collections.Counter(t for b in docs.collect() for t in re.findall(r"[^ \t\n\r\f]+", b.body))
    assert dict(rows(text.word_count(text.doc_lines(docs)))) == dict(brute)


def test_tokenizers_agree_on_clean_lines(spark):
    # On single-spaced lines without padding both tokenizers must count the same words.
    lines = spark.range(40).selectExpr("concat_ws(' ', transform(sequence(0, id % 7), i -> concat('w', (id * i) % 5))) AS line")
    assert rows(text.word_count(lines), "word") == rows(text.word_count_space(lines), "word")
