"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import re
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.text import text_column, with_results

# The split pattern that belongs to the rank files: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two visible characters always starts a match of SPLIT, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 50_000
# White space as the split pattern knows it, in runs so long that the pattern's look-ahead could exhaust the stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


def encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local_ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS):
    """Parts of a long text, cut only where no match of the split pattern can cross."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def ids_of(text: str, enc, long_space: re.Pattern = LONG_SPACE) -> np.ndarray:
    ids, start = [], 0

    def ordinary(until: int) -> None:
        ids.extend(np.array(enc.encode_ordinary(part), np.int32) for part in pieces(text[start:until]))

    for run in long_space.finditer(text):
        # The pattern takes a run as one match, but leaves its last character to what follows.
        end = run.end() - (run.end() < len(text))
        ordinary(run.start())
        ids.append(np.array(enc._encode_single_piece(text[run.start() : end]), np.int32))
        start = end
    ordinary(len(text))
    return np.concatenate(ids)


def encode(df: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, without special tokens.

    NULL and empty texts have no ids. The rank file (about a megabyte) is read
    where the job starts and travels with the tasks.
    """
    ranks = Path(rank_file).read_bytes()

    def prepare():
        enc = encoding(ranks)
        return lambda texts: [(ids_of(t, enc),) for t in texts]

    return with_results(df, text_column(text, "token_ids array<int>", prepare), ["token_ids"])


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for (NULL ids: no bytes)."""
    ranks = Path(rank_file).read_bytes()

    def prepare():
        enc = encoding(ranks)
        return lambda rows: [(enc.decode_bytes(row.tolist()),) for row in rows]

    return with_results(df, text_column(ids, "decoded binary", prepare), ["decoded"])
