"""Token counts and ids against the tokenizer libraries, on texts made up for the tests."""

import os
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import bpe, token_counts

TEXTS = [None, "", " ", "it's  two\n\n lines ", "x <|endoftext|> y", "naïve 12 €", "a" * 3000, " word" * 30_000, "漢字 かな՘", "\x1c\x85 　."]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def enc():
    with open(path("byte_bpe_50k.tiktoken"), "rb") as f:
        return bpe.encoding(f.read())


def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = token_counts.token_counts(df.withColumn("n_tokens", df.text), path("byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "1", " ", "\n", "'s", "’", "—", "漢", "。", "か", "😀", "Ꟈ", "𞤀", "\u180e", "\u200b", "<|endoftext|>", ".", "<|"]), max_size=30))
def test_counts_of_mixed_scripts(parts):
    counter = token_counts.piece_counter(Path(path("byte_bpe_50k.json")).read_text())
    text = "".join(parts)
    assert counter.count([text]) == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids)]


def test_settled_characters_are_split_like_the_tokenizer_splits_them():
    counter = token_counts.piece_counter(Path(path("byte_bpe_50k.json")).read_text())
    for start in range(0, 0x20000, 0x800):
        settled = [c for c in map(chr, range(start, start + 0x800)) if not 0xD800 <= ord(c) < 0xE000 and token_counts.is_settled(c)]
        text = "".join(f"a{c}1{c}." for c in settled)
        parts = [text[a:b] for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert counter.split(text) == parts


def test_ids_equal_the_library_and_decode_exactly(spark, enc):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = bpe.decode(bpe.encode(df, path("byte_bpe_50k.tiktoken")), path("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert [r.token_ids for r in got] == [enc.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded) for r in got] == [(t or "").encode() for t in TEXTS]
    assert bpe.encode(df.limit(0), path("byte_bpe_50k.tiktoken")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("ab1' .\n\t’é", max_size=60), st.integers(1, 9))
def test_cutting_long_texts_changes_nothing(enc, text, size):
    parts = list(bpe.pieces(text, size))
    assert "".join(parts) == text
    assert [i for p in parts for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text("a' \n\t\x1c　.", max_size=40))
def test_runs_of_white_space_taken_apart_change_nothing(enc, text):
    short = re.compile(bpe.LONG_SPACE.pattern.replace("20000", "3"))
    assert bpe.ids_of(text, enc, short).tolist() == enc.encode_ordinary(text)


def test_very_long_white_space(enc):
    text = "a" + " \n" * 1_000_000 + "b"
    assert enc.decode(bpe.ids_of(text, enc).tolist()) == text
