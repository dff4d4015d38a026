"""Scores documents by the difference of two n-gram models' losses.

A target model and a background model share one vocabulary: all words of the background's
texts.  Both are bigram models with Dirichlet smoothing towards single words, and the
target's single words are smoothed towards the background's.  A document's score is the
mean over its words of the target's loss less the background's: the lower, the more it
reads like the target.

No document is scored by models that have counted it.  The texts fall into two halves by
their hash, and each half is scored by what the other one holds; copies of a text share a
half.

The counts grow with the corpus, so no task holds them all.  Words and word pairs are keys
in ranges of hashes.  Each block of documents lists its distinct keys by range.  The task of
a range adds up the counts of all blocks and answers each block with those of the other
half; then the block's documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.groups import whole_groups
from roomlens.llm.idfilter import IdFilter
from roomlens.llm.scratch import Scratch
from roomlens.llm.words import NOT_WORD_ASCII, hash_words, mix, slices

_BYTES_PER_RANGE = 6 << 20
_BLOCK_BYTES = 4 << 20

# Keys that stand for the start of a text, counted once a text, and for any word.
_START, _ANY = mix(np.array([1, 2], np.uint64))


def _keys(words: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys of a block whose texts have ``words[places]``, cut at ``bounds``.

    With them come the places among the keys of each word (then of the two special ones), of
    each pair in the texts, and the place among the words of each pair's first word.
    """
    words = np.append(words, [_START, _ANY])
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = len(words) - 2
    pairs = mix(words[before] * np.uint64(0x9E3779B97F4A7C15) + words[places])
    keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, place[: len(words)], place[len(words) :], before


def _within(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted keys of one range lie in it, from 0 to 2**32 - 1: the 32 bits that follow the range's number."""
    high, low = (keys >> np.uint64(32)) * np.uint64(ranges), (keys & np.uint64(0xFFFFFFFF)) * np.uint64(ranges) >> np.uint64(32)
    return (high + low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1, compressed, after their count.

    They are laid out as four runs of bytes, lowest first: the high ones are mostly zeros.
    """
    raw = np.minimum(numbers, 0xFFFFFFFF).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(value: pa.Scalar) -> np.ndarray:
    packed = value.as_buffer()
    raw = pa.decompress(packed.slice(8), 4 * int.from_bytes(packed[:8], "little"), codec="zstd")
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


_BLOCK = pa.schema([("block", pa.int64()), ("half", pa.bool_()), ("words", pa.binary()), ("places", pa.binary()), ("bounds", pa.binary()), ("ids", pa.binary())])
_BLOCK_SQL = "block long, half boolean, words binary, places binary, bounds binary, ids binary"
_PART = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("half", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())])
_PART_SQL = "block long, part int, half boolean, keys binary, counts binary"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one half: their distinct words, and each text as places among these."""
    for batch in batches:
        for both in slices(batch, "text", _BLOCK_BYTES):
            for half in (False, True):
                part = both.filter(both.column("half") if half else pc.invert(both.column("half")))
                if not part.num_rows:
                    continue
                hashes, bounds = hash_words(part.column("text"), NOT_WORD_ASCII)
                words, places = np.unique(hashes, return_inverse=True)
                ids = part.column("id")
                known = np.asarray(ids.is_valid()).tobytes()
                ids = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
                yield _batch([(part.column("row")[0].as_py(), half, words.tobytes(), _pack(places), bounds.astype(np.int64).tobytes(), ids + known)], _BLOCK)


def _texts(block: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, places and bounds."""
    return np.frombuffer(block["words"].as_buffer(), np.uint64), _unpack(block["places"]), np.frombuffer(block["bounds"].as_buffer(), np.int64)


def _ask(ranges: int):
    """The keys and counts of each block by range, keys as steps from one to the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                words, places, bounds = _texts(block)
                keys, word_at, pair_at, _ = _keys(words, places, bounds)
                times = np.bincount(pair_at, minlength=len(keys))
                times[word_at] += np.append(np.bincount(places, minlength=len(words)), [np.count_nonzero(np.diff(bounds)), len(places)])
                owner = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = np.searchsorted(owner, np.arange(ranges + 1, dtype=np.uint64))
                number, half = block["block"].as_py(), block["half"].as_py()
                rows = []
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[r], cuts[r + 1])
                    rows.append((number, r, half, _pack(np.diff(_within(keys[own], ranges), prepend=0)), _pack(times[own])))
                yield _batch(rows, _PART)

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the keys that each block lists in a range, the counts of the other half in both corpora."""
    for table, bounds in whole_groups(batches, "part"):
        for start, stop in zip(bounds, bounds[1:]):
            group = table.slice(start, stop - start)
            keys = [np.cumsum(_unpack(value)).astype(np.uint32) for value in group.column("keys")]
            at = np.cumsum([0, *map(len, keys)])
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            target, half = (group.column(name).to_numpy().astype(np.int64) for name in ("target", "half"))
            times = np.concatenate([_unpack(value) for value in group.column("counts")])
            sums = np.bincount(4 * place + np.repeat(2 * half + target, np.diff(at)), times, 4 * len(distinct)).reshape(-1, 2, 2)
            for i, block in enumerate(group.column("block").to_pylist()):
                if not target[i]:
                    background, wanted = sums[place[at[i] : at[i + 1]], 1 - half[i]].T
                    yield _batch([(block, group.column("part")[i].as_py(), bool(half[i]), _pack(wanted), _pack(background))], _PART)


def _losses(target: np.ndarray, background: np.ndarray, word_at: np.ndarray, pair_at: np.ndarray, places: np.ndarray, before: np.ndarray, smoothing: float, prior: float):
    """Loss under the target model less that under the background model, for each word of a block's texts."""
    wanted, usual = target[word_at], background[word_at]
    usual_share = usual / max(usual[-1], 1)
    wanted_share = (wanted + prior * usual_share) / (wanted[-1] + prior)
    scale = min(1.0, wanted[-1] / max(usual[-1], 1))
    known = usual[places] > 0
    places, before, pair_at = places[known], before[known], pair_at[known]
    chance = (target[pair_at] + smoothing * wanted_share[places]) / (wanted[before] + smoothing)
    usual_chance = (scale * background[pair_at] + smoothing * usual_share[places]) / (scale * usual[before] + smoothing)
    losses = np.zeros(len(known))
    losses[known] = np.log(usual_chance / chance)
    return losses


def _score(smoothing: float, prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, "block"):
            for start, stop in zip(groups, groups[1:]):
                group = table.slice(start, stop - start)  # sorted by part: first the texts, then the answers in the order of keys
                words, places, bounds = _texts({name: group.column(name)[0] for name in ("words", "places", "bounds")})
                _, word_at, pair_at, before = _keys(words, places, bounds)
                target, background = (np.concatenate([_unpack(value) for value in group.column(name)[1:]]) for name in ("keys", "counts"))
                losses = _losses(target, background, word_at, pair_at, places, before, smoothing, prior)
                sums = np.concatenate([[0], np.cumsum(losses)])
                count, rows = np.diff(bounds), len(bounds) - 1
                ids = group.column("ids")[0].as_buffer()
                known = np.frombuffer(ids, bool, rows, 8 * rows)
                mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(count, 1)
                yield pa.record_batch(
                    {"id": pa.array(np.frombuffer(ids, np.int64, rows), mask=~known), "n_words": pa.array(count), "score": pa.array(mean, mask=count == 0)}
                )

    return run


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, id: str = "doc_id", text: str = "text", smoothing: float = 50.0, prior: float = 1000.0
) -> DataFrame:
    """Scores all documents against the target texts: those whose id is in ``target_ids``.

    The background is all documents, its pair counts scaled to the target's size, so that
    neither model is sharper only for having seen more text.  ``smoothing`` and ``prior``
    are the weights, in words, of single words in the pairs' chances and of the background
    in the target's single words.  Returns the id column, ``n_words`` and ``score``.

    Words that the other half of the corpus lacks add nothing to a score.  Texts that are
    null or without words have no score; rows whose id is null or repeated are scored like
    others.  Without target texts all scores are 0.  Within a range, keys are told apart by
    32 bits of their hash: about one in a thousand shares its count with another.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), content.alias("text"),
        (F.xxhash64(content) % 2 == 0).alias("half"),
    )
    ids = target_ids.select(F.col(id).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    wanted = IdFilter.of(ids, "id")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(wanted.may_hold(batch.column("id")))

    target = texts.mapInArrow(likely, texts.schema).join(ids, "id", "left_semi").select("row", "id", "text", "half")
    ranges = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // _BYTES_PER_RANGE + 1
    blocks = scratch.keep(texts.mapInArrow(_blocks, _BLOCK_SQL), "blocks")
    asked = blocks.mapInArrow(_ask(ranges), _PART_SQL).withColumn("target", F.lit(False))
    asked = asked.union(target.mapInArrow(_blocks, _BLOCK_SQL).mapInArrow(_ask(ranges), _PART_SQL).withColumn("target", F.lit(True)))
    answers = asked.repartition(ranges, "part").sortWithinPartitions("part").mapInArrow(_answer, _PART_SQL)
    joined = blocks.withColumn("part", F.lit(-1)).unionByName(answers, allowMissingColumns=True)
    joined = joined.repartition(ranges, "block").sortWithinPartitions("block", "part")
    return joined.mapInArrow(_score(smoothing, prior), "id long, n_words long, score double").withColumnRenamed("id", id)
