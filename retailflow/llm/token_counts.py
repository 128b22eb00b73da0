"""Token counts of whole texts, exactly as the tokenizer library gives them.

Byte-level BPE first cuts a text into pieces (words with their leading blank,
numbers, punctuation) and then merges inside each piece.  Most pieces of
ordinary text are vocabulary strings that end up as one token.  Which ones do
is proven once per worker: every vocabulary string is encoded alone, and those
that give one token are known from then on.  A text's count is then a sum of
look-ups, and only the remaining pieces are merged, with a bounded memory for
those that come again.

Null texts count as empty: no bytes and no tokens.  A special token's string
inside a text counts as that token, which is the library's default.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from ..session import ship_package
from .columns import read_table

TOKEN_LIMIT = 512

# Characters whose classes all Unicode versions in use agree on.  Texts that hold
# another one are left to the library as a whole.
SETTLED = ((0x0, 0x557), (0x2000, 0x206F), (0x20A0, 0x20BF), (0x3000, 0xA48C), (0xAC00, 0xD7A3))


def _ranges(member: Callable[[str], bool]) -> str:
    """A character class of the settled characters that ``member`` accepts."""
    found: list[list[int]] = []
    for code in (c for first, last in SETTLED for c in range(first, last + 1)):
        if member(chr(code)):
            if found and found[-1][1] == code - 1:
                found[-1][1] = code
            else:
                found.append([code, code])
    return "".join(f"\\u{first:04x}-\\u{last:04x}" for first, last in found)


_LETTER = _ranges(lambda c: unicodedata.category(c)[0] == "L")
_NUMBER = _ranges(lambda c: unicodedata.category(c)[0] == "N")
_BLANK = _ranges(lambda c: c.isspace() and not "\x1c" <= c <= "\x1f")

UNSETTLED = re.compile(f"[^{_ranges(lambda c: True)}]")

# How byte-level BPE cuts texts into pieces: words, contractions, numbers and
# punctuation, each with one leading blank, and other white space.
PIECES = re.compile(
    f" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
    f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

# Byte-level vocabularies write each byte as one printable character: itself if
# it is printable in Latin-1, else the next free one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = {b: 0x100 + k for k, b in enumerate(_HIDDEN)}


class PieceCounts(dict):
    """Tokens by piece: vocabulary strings proven to be one token, and pieces met so far."""

    def __init__(self, definition: str, most: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.encode = functools.partial(tokenizer.encode, add_special_tokens=False)
        self.merge = tokenizer.model.tokenize
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.most = most
        for token in range(tokenizer.get_vocab_size(with_added_tokens=False)):
            piece = tokenizer.decode([token], skip_special_tokens=False)
            if piece and len(self.encode(piece).ids) == 1:
                self[piece] = 1

    def __missing__(self, piece: str) -> int:
        count = len(self.merge(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        if len(self) < self.most and len(piece) <= 64:
            self[piece] = count
        return count

    def of(self, text: str) -> int:
        if (not text.isascii() and UNSETTLED.search(text)) or any(s in text for s in self.special):
            return len(self.encode(text).ids)
        return sum(map(self.__getitem__, PIECES.findall(text)))


@functools.lru_cache(maxsize=1)
def piece_counts(definition: str) -> PieceCounts:
    """One per worker."""
    return PieceCounts(definition)


def check_definition(definition: str) -> str:
    """Refuse tokenizers that cut texts in another way."""
    parts = json.loads(definition)
    cut = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") \
            or not cut.get("use_regex", True):
        raise ValueError("only byte-level BPE without normalizer and added blank is supported")
    return definition


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text.  The file is read where this is called."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(check_definition(file.read()))

    @pandas_udf(LongType())
    def counted(texts: pd.Series) -> pd.Series:
        counts = piece_counts(shared.value)
        return pd.Series([counts.of(text) if text else 0 for text in texts], dtype="int64")

    return docs.withColumn(name, counted.asNondeterministic()(F.col(text)))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes, tokens and whether the token limit is passed, for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(folder, "byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
