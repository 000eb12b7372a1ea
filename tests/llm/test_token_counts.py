"""Token counts against the tokenizers library.  All texts are made up for the tests."""

import os
import random

import pytest

from sparktally.llm.token_counts import count_tokens

PIECES = [*"ab  \n\t.,'<|>1é× 　数÷-_", "'s", "'re", "<|endoftext|>", "<|ENDOFTEXT|>", "\r\n", " word", "don't", "  "]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    out = ["".join(pick.choices(PIECES, k=pick.randrange(60))) for _ in range(300)]
    out += ["".join(pick.choices(PIECES, k=3000)) for _ in range(4)]
    return [*out, None, "", " ", "a" * 5000, "é" * 2001 + " b", "x" * 900 + " " * 900 + "<|endoftext|>" * 40 + "y z" * 300, out[0]]


@pytest.mark.parametrize(("name", "chunk", "overlap"), [("byte_bpe_50k.json", 1 << 16, 256), ("byte_bpe_50k.json", 101, 7), ("byte_bpe_50k.json", 700, 64),
                                                       ("word_bpe_49k.json", 1 << 16, 256)])
def test_counts_equal_the_library(spark, texts, name, chunk, overlap):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, total string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, chunk=chunk, overlap=overlap).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), path).count() == 0
