"""Token counts of whole texts, from piece counts of distinct pre-tokens."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from functools import lru_cache
from operator import mul
from pathlib import Path

from pyspark.sql import DataFrame

from riskloom.llm.bpe import SPLIT
from riskloom.llm.text import text_column, with_results

# Pre-tokens whose piece counts a worker process keeps; beyond it the table starts anew.
MAX_KNOWN = 200_000
# Pre-tokens tokenised at once; the tokenizer describes each of their tokens in full.
ENCODE_ROWS = 5_000


# Places where no pre-token can reach across: before a space between two ASCII characters, and between a
# Chinese or Japanese character and a full stop or comma.
SAFE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[。、，])")


def kind_of(category: str) -> str:
    """What the split pattern makes of a Unicode category: letters, numbers, white space or other characters."""
    return category[0] if category[0] in "LNZ" else "other"


@lru_cache(maxsize=None)
def is_settled(c: str) -> bool:
    """Whether every version of Unicode in use gives the character the same kind.

    Letters, numbers and white space have been added over the years, and
    tokenizers and this process may know different versions. Symbols and marks
    are split like unassigned characters, so their age doesn't matter.
    """
    now = unicodedata.category(c)
    return c < "\u0530" or now != "Cn" and kind_of(now) == kind_of(unicodedata.ucd_3_2_0.category(c))


class PieceCounter:
    """Counts tokens without building ids of a text.

    A byte-level BPE never merges across pre-tokens. So each distinct pre-token
    is tokenised once, and a text's count is the sum of its pre-tokens'
    frequencies times their piece counts.
    """

    def __init__(self, tokenizer_json: str, max_known: int = MAX_KNOWN):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.split = regex.compile(SPLIT).findall
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.max_known = max_known

    def pre_tokens(self, text: str) -> list[str]:
        """A text's pre-tokens. Around added tokens and characters of unsettled kind, whole stretches stand for theirs."""
        unsettled = [] if text.isascii() else [c for c in set(text) if not is_settled(c)]
        marks = unsettled + [t for t in self.added if t in text]
        if not marks:
            return self.split(text)
        marked = re.compile("|".join(map(re.escape, marks))).search
        out = []
        for part in SAFE_CUT.split(text):
            out.extend([part] if marked(part) else self.split(part))
        return out

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [Counter(self.pre_tokens(t)) for t in texts]
        if len(self.known) > self.max_known:
            self.known.clear()
        new = [p for p in set().union(*frequencies) if p not in self.known]
        for k in range(0, len(new), ENCODE_ROWS):
            block = new[k : k + ENCODE_ROWS]
            for pre_token, e in zip(block, self.tokenizer.encode_batch(block, add_special_tokens=False)):
                self.known[pre_token] = len(e.ids)
        return [sum(map(mul, f.values(), map(self.known.__getitem__, f))) for f in frequencies]


@lru_cache(maxsize=1)
def piece_counter(tokenizer_json: str) -> PieceCounter:
    """One counter for all tasks of a worker process, so that neither tokenizers nor tables pile up."""
    return PieceCounter(tokenizer_json)


def token_counts(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text as the byte-level BPE tokenizer file gives them.

    No begin, end or other added tokens are counted unless the text itself
    holds their strings. NULL counts as empty. Repeated rows are counted each;
    an input column ``n_tokens`` is replaced.
    """
    tokenizer = Path(tokenizer_file).read_text()

    def prepare():
        counter = piece_counter(tokenizer)
        return lambda texts: [(n,) for n in counter.count(texts)]

    return with_results(df, text_column(text, "n_tokens bigint", prepare), ["n_tokens"])
