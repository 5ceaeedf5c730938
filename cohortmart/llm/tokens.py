"""Token ids and token counts for byte-level BPE vocabularies (`tokenizer.json` files).

Counting takes a shortcut. Before the job starts, every vocabulary string is encoded alone; those that give exactly
one token are whole tokens. A text is then cut into the vocabulary's pre-tokens, whole tokens count as one by a
lookup, and only the remaining pre-tokens go through the merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts text before merging: contractions, words, numbers and signs with a leading space, blanks.
PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Counts of merged pre-tokens that a task remembers.
REMEMBERED = 300_000


class ByteLevelBpe:
    """A vocabulary with its special strings, which count as one token wherever a text has them."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        kind = parts["pre_tokenizer"] or {}
        if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer or added leading space is supported")
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made):
            raise ValueError("the merges must be ranked in the order of their token ids")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        letters = {c: b for b, c in enumerate(_byte_letters())}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, unsigned 32-bit."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def merged_length(self, pre_token: str) -> int:
        return len(self._bpe.encode_ordinary(pre_token))


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as exactly one token."""
    tokenizer = Tokenizer.from_str(definition)
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    letters = {c: b for b, c in enumerate(_byte_letters())}
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            strings.append(bytes(letters[c] for c in token).decode())
        except (UnicodeDecodeError, KeyError):
            continue
    cut = regex.compile(PRE_TOKEN)
    strings = [s for s in strings if s not in special and cut.findall(s) == [s]]
    return frozenset(s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1)


def token_counter(definition: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    bpe, cut = ByteLevelBpe(definition), regex.compile(PRE_TOKEN)
    specials = regex.compile("|".join(map(regex.escape, sorted(bpe.special, key=len, reverse=True))) or r"(?!)")

    class Lengths(dict):
        def __missing__(self, pre_token: str) -> int:
            if len(self) > len(whole) + REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(whole, 1))
            n = bpe.merged_length(pre_token)
            if len(pre_token) < 100:
                self[pre_token] = n
            return n

    lengths = Lengths(dict.fromkeys(whole, 1))

    def count(text: str) -> int:
        parts = specials.split(text)
        return len(parts) - 1 + sum(sum(map(lengths.__getitem__, cut.findall(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """`docs` with `n_tokens`, as the tokenizer counts without added special tokens; a NULL text has none.

    Rows are counted alone, so NULL or repeated ids are fine. An existing `n_tokens` is replaced.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(*shared.value)
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", n_tokens(text_col))


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 as it is, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]
