"""Byte-pair encoding and decoding of whole texts with a byte-level tokenizer's vocabulary.

Texts are cut into words by the tokenizers' fixed pattern.  Each word that a Python worker
has not met yet is spelled by the token automaton; the worker remembers the result for its
later tasks.  Decoding puts the tokens' labels back together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomlens.llm.automaton import read_automaton
from roomlens.llm.words import slices

# How byte-level tokenizers split text: contractions, then words, numbers and other marks, each with one blank before it.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_WORD_START = regex.compile(r"(?<=\P{White_Space}) (?=\p{L})")
_SECTION = 1 << 20
_KNOWN_BYTES = 96 << 20
_ENTRY_BYTES = 150


def _sections(text: str) -> Iterator[str]:
    """Cuts a long text where a word starts, so that its words never all lie in memory."""
    start = 0
    while found := _WORD_START.search(text, start + _SECTION):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class BytePairs:
    """Token ids of texts and texts of token ids."""

    def __init__(self, tokenizer: str):
        self._automaton, special = read_automaton(tokenizer)
        self._special = {text: np.array([id], "<u4").tobytes() for text, id in special.items() if text}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self._known: dict[str, bytes] = {}
        self._used = 0

    def _split(self, text: str) -> list[str]:
        if self._marks is None or not self._marks.search(text):
            return WORDS.findall(text)
        words = []
        for part in self._marks.split(text):
            words += [part] if part in self._special else WORDS.findall(part)
        return words

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self._known))
        if self._used > _KNOWN_BYTES:
            self._known, self._used, new = {}, 0, list(words)
        for start in range(0, len(new), 8192):
            part = new[start : start + 8192]
            codes = self._automaton.encode([word.encode() for word in part])
            self._known.update(zip(part, codes))
            self._used += sum(map(len, part)) + sum(map(len, codes)) + _ENTRY_BYTES * len(part)
        self._known.update(self._special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; special tokens' texts count as those tokens."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for row, text in enumerate(texts):
            for section in _sections(text):
                waiting.append((row, self._split(section)))
                size += len(section)
                if size > _SECTION:
                    self._flush(waiting, found)
                    waiting, size = [], 0
        self._flush(waiting, found)
        return [b"".join(parts) for parts in found]

    def _flush(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        self._learn(set().union(*(words for _, words in waiting)))
        for row, words in waiting:
            found[row].append(b"".join(map(self._known.__getitem__, words)))

    def decode(self, ids: bytes) -> str:
        """The text of a run of ids; ids without a token add nothing, and bytes that are no text become U+FFFD."""
        labels = self._automaton.labels
        tokens = np.frombuffer(ids, "<u4")
        return b"".join(map(labels.__getitem__, tokens[tokens < len(labels)].tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer: str) -> BytePairs:
    """One per Python worker, shared by its tasks."""
    return BytePairs(tokenizer)


def _mapped(df: DataFrame, source: str, target: str, type: T.DataType, convert) -> DataFrame:
    """``df`` with column ``target`` made from ``source`` by ``convert``, a function of an Arrow array."""
    names = [c for c in df.columns if c != target]
    schema = T.StructType([*(df.schema[c] for c in names), T.StructField(target, type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source, _SECTION):
                columns = {c: part.column(c) for c in names}
                columns[target] = convert(part.column(source))
                yield pa.record_batch(columns)

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds column ``ids``: each whole text's token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  Null and empty texts
    have no ids (an empty value).  Every row stays, repeated or not, with its other columns;
    an existing column ``ids`` is replaced.  Letters that Unicode added after the tokenizer
    library's version may be cut from their neighbours differently than that library does.
    """
    return _mapped(
        docs, text, ids, T.BinaryType(),
        lambda column: pa.array(byte_pairs(tokenizer).encode(column.fill_null("").to_pylist()), pa.binary()),
    )


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Adds column ``text``: the text that a run of ids spells; null and empty runs give an empty text.

    Every row stays with its other columns; an existing column ``text`` is replaced.
    """
    return _mapped(
        encoded, ids, text, T.StringType(),
        lambda column: pa.array([byte_pairs(tokenizer).decode(v or b"") for v in column.to_pylist()], pa.string()),
    )
