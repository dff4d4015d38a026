"""Packs token streams into sequences of fixed length, with similar documents side by side.

Each document's tokens are hashed into a vector that is projected to three dimensions.
Documents are ordered by their place on a Hilbert curve through that space and laid
end to end along it; the line is cut every ``length`` tokens.  Only the last sequence
of all needs padding, and documents that share a sequence are alike.
"""

from __future__ import annotations

import json
import string
import unicodedata
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomlens.llm.hilbert import hilbert_keys
from roomlens.llm.scratch import Scratch
from roomlens.llm.words import joined, slices, text_buffers, value_offsets

_DIMENSIONS = 3
_BITS = 16
_KNOWN_BYTES = 96 << 20
_ENTRY_BYTES = 150
_SLICE_BYTES = 2 << 20
_LINE_WORDS = 200
_BLANK, _WORD, _MARK, _ODD = 0, 1, 2, 4


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which characters of at most two bytes in UTF-8 are letters, and letters alone when put small (İ gets a dot of its own)."""
    return np.array([chr(code).isalpha() and chr(code).lower().isalpha() for code in range(0x800)])


class WordEncoder:
    """Token ids of texts, as little-endian 16-bit numbers, remembered by word.

    For tokenizers that never join characters across a blank or a new line, nor letters or
    digits with other marks, that put capitals into small letters, and that take a run of
    small letters as it stands.
    Encoding such parts one by one gives the ids of the whole text.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        parts = json.loads(tokenizer)
        special = "".join(t["content"] for t in parts["added_tokens"])
        self._kinds = np.full(256, _ODD, np.uint8)
        self._kinds[list(b" \n")] = _BLANK
        self._kinds[list((string.ascii_letters + string.digits).encode())] = _WORD
        self._kinds[list("".join(set(string.punctuation) - {"'", *special}).encode())] = _MARK
        suffix = parts["model"].get("end_of_word_suffix")
        self._closes = np.zeros(1 << 16, bool)
        self._closes[[i for piece, i in parts["model"]["vocab"].items() if suffix and piece.endswith(suffix)]] = True
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        parts["normalizer"] = None
        parts["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}
        self._letters = Tokenizer.from_str(json.dumps(parts))
        self._known: dict[str, bytes] = {}
        self._used = 0

    def _remember(self, words: Collection[str], ids: list[bytes]) -> None:
        self._known.update(zip(words, ids))
        self._used += sum(map(len, words)) + sum(map(len, ids)) + _ENTRY_BYTES * len(ids)

    def _learn_lines(self, words: list[str]) -> list[str]:
        """Learns plain words a line at a time, cut after the pieces that end a word; returns those of lines it can't cut."""
        lines, left = [words[k : k + _LINE_WORDS] for k in range(0, len(words), _LINE_WORDS)], []
        for line, encoding in zip(lines, self._letters.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint16)
            stops = (2 * np.flatnonzero(self._closes[ids]) + 2).tolist()
            if len(stops) != len(line):
                left += line
                continue
            ids = ids.tobytes()
            self._remember(line, [ids[start:stop] for start, stop in zip([0, *stops], stops)])
        return left

    def _learn(self, words: list[str]) -> None:
        plain, others = [], []
        for word in words:
            small = word.isalpha() and (word.islower() if word.isascii() else word == word.lower() and unicodedata.is_normalized("NFC", word))
            (plain if small else others).append(word)
        others += self._learn_lines(plain)
        for start in range(0, len(others), 10_000):
            some = others[start : start + 10_000]
            encodings = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self._remember(some, [array("H", encoding.ids).tobytes() for encoding in encodings])

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """All runs of letters and digits, in small letters, and of marks, in order; and the bounds of each text's among them.

        Characters that may belong to both sides, such as apostrophes and accents of their own, stay with both.
        """
        kinds = self._kinds[data]
        leads = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] < 0xE0))
        leads = leads[_letters()[(data[leads] & 0x1F).astype(np.int64) << 6 | data[leads + 1] & 0x3F]]
        kinds[leads] = kinds[leads + 1] = _WORD
        opens = np.ones(len(data), bool)
        opens[1:] = (kinds[:-1] == _BLANK) | ((kinds[:-1] | kinds[1:]) == _WORD | _MARK)
        opens[offsets[offsets < len(data)]] = True
        solid = kinds != _BLANK
        opens &= solid
        places, data = np.flatnonzero(opens), data[solid]
        stops = np.append(np.flatnonzero(opens[solid]), len(data))
        if len(places):
            plain = np.bitwise_or.reduceat(kinds, places) == _WORD
            capitals = (data >= ord("A")) & (data <= ord("Z")) & np.repeat(plain, np.diff(stops))
            data = data + (capitals.view(np.uint8) << 5)
        return pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(stops), pa.py_buffer(data)), np.searchsorted(places, offsets)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        data, offsets = text_buffers(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        words, bounds = self._words(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        words = words.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._used > _KNOWN_BYTES:
            self._known, self._used = {}, 0
        found = list(map(self._known.get, different))
        new = [k for k, ids in enumerate(found) if ids is None]
        self._learn([different[k] for k in new])
        for k in new:
            found[k] = self._known[different[k]]
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        stops = value_offsets(ids)[bounds].tolist()
        ids = joined(ids)
        return [ids[start:stop] for start, stop in zip(stops, stops[1:])]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One per Python worker, shared by its tasks."""
    return WordEncoder(tokenizer)


def _encode(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        directions = np.random.default_rng(11).standard_normal((1 << 16, _DIMENSIONS)).astype(np.float32)
        closing = array("H", [end]).tobytes()
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                tokens = [ids + closing for ids in encoder.encode(part.column("text"))]
                sizes = np.array([len(ids) // 2 for ids in tokens])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                vectors = directions.take(np.frombuffer(b"".join(tokens), np.uint16), axis=0)
                places = np.add.reduceat(vectors, starts, axis=0, dtype=np.float64) / sizes[:, None]
                columns = {"row": part.column("row"), "id": part.column("id"), "tokens": pa.array(tokens, pa.binary())}
                columns["size"] = pa.array(sizes)
                columns |= {f"x{k}": pa.array(places[:, k]) for k in range(_DIMENSIONS)}
                yield pa.record_batch(columns)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                columns: dict[str, list] = {k: [] for k in ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
                for id, tokens, place in zip(*(part.column(c).to_pylist() for c in ("id", "tokens", "place"))):
                    ids = np.frombuffer(tokens, np.uint16).astype("<u4")
                    cuts = [0, *range(length - place % length, len(ids), length), len(ids)]
                    for start, stop in zip(cuts, cuts[1:]):
                        sequence, offset = divmod(place + start, length)
                        values = (id, start, stop - start, ids[start:stop].tobytes(), len(ids), sequence, offset)
                        for column, value in zip(columns.values(), values):
                            column.append(value)
                types = {"ids": pa.binary()}
                yield pa.record_batch({k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()})

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cuts all documents into pieces of sequences of ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file, of at most 65,536 ids, that
    suits ``WordEncoder``.  Each document is followed by the id ``end``.  Null
    and empty texts are that id alone; every row of ``docs`` counts, whether or not its id
    is null or repeated.  Returns a row for each piece: the id column, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  All sequences are full but the last.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), F.col(text).alias("text")
    )
    places = ", ".join(f"x{k} double" for k in range(_DIMENSIONS))
    encoded = scratch.keep(
        texts.mapInArrow(_encode(tokenizer, end), f"row long, id long, tokens binary, size long, {places}"), "tokens"
    )
    spread = encoded.agg(*(f(f"x{k}") for k in range(_DIMENSIONS) for f in (F.avg, F.stddev_pop))).first()

    @F.pandas_udf("long")
    def key(*x):
        cells = [
            np.clip((v.to_numpy() - spread[2 * k]) / (spread[2 * k + 1] or 1) / 8 + 0.5, 0, 1) * ((1 << _BITS) - 1)
            for k, v in enumerate(x)
        ]
        return pd.Series(hilbert_keys(np.stack(cells, axis=1).astype(np.int64), _BITS))

    keyed = scratch.keep(encoded.select("row", "size", key(*(f"x{k}" for k in range(_DIMENSIONS))).alias("key")), "keys")
    ordered = scratch.keep(keyed.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id()), "order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ordered.groupBy("part").agg(F.sum("size").alias("total")).withColumn("base", F.sum("total").over(before))
    within = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("inner", F.sum("size").over(within)).join(F.broadcast(bases), "part")
    placed = placed.select("row", (F.coalesce("base", F.lit(0)) + F.coalesce("inner", F.lit(0))).alias("place"))
    pieces = encoded.select("row", "id", "tokens").join(placed, "row").select("id", "tokens", "place").mapInArrow(
        _cut(length),
        "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return pieces.withColumnRenamed("id", id)
