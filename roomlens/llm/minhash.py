"""Near-duplicate texts: banded MinHash candidates, Bayesian pruning, exact checks.

1. One pass over the texts hashes each document's set of word shingles and signs
   it.  Documents with equal sets fall together at once, so thousands of copies
   cost no comparison.
2. Signatures are cut into bands; documents that share a band are candidates.  In
   each group, all members meet one hub rather than each other.  Members that
   are linked to it need no more comparisons among themselves.
3. A candidate pair's signatures are compared batch by batch.  The pair is dropped
   once the posterior probability that its similarity reaches the threshold falls
   below the chosen miss probability.
4. The full shingle sets decide about the pairs that are left.
5. Members of a group that are still apart are compared in blocks: a task gets two
   blocks, compares them in memory and returns links only, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.components import connected
from roomlens.llm.groups import whole_groups
from roomlens.llm.idfilter import IdFilter
from roomlens.llm.scratch import Scratch
from roomlens.llm.words import hash_words, mix, slices

_BATCH = 32
_ROWS = 6
_BLOCK_ROWS = 1024
_BLOCK_SHINGLES = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingles of ``words`` words, Jaccard similarity of ``threshold`` or more.

    ``miss`` is the chance to lose a pair that is exactly at the threshold, once in
    banding and once in pruning.  The number of bands follows from it.
    """

    words: int = 5
    threshold: float = 0.8
    miss: float = 1e-5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - self.threshold**_ROWS))

    def steps(self) -> list[tuple[int, int]]:
        """After how many compared values a pair needs how many equal ones."""
        return [(n, self.least_matches(n)) for n in range(_BATCH, self.bands * _ROWS + 1, _BATCH)]

    def least_matches(self, compared: int) -> int:
        """Fewest equal values among ``compared`` for which the threshold is not yet ruled out.

        With a uniform prior, the posterior probability of a similarity of at least
        t after m matches in n is that of at most m successes in n + 1 trials of t.
        """
        t, total = self.threshold, 0.0
        for matches in range(compared + 1):
            total += math.comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
            if total >= self.miss:
                return matches
        return compared


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one document's word hashes; a shorter document is one shingle."""
    if len(hashes) == 0:
        return hashes
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return np.unique(mix(out))


def _signature(members: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = members.astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        part = factors * low[start : start + 1024]
        part += shifts
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _sign(near: Similarity):
    draw = np.random.default_rng(7)
    size = near.bands * _ROWS
    factors = (draw.integers(0, 1 << 32, (size, 1), np.uint32)) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, (size, 1), np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, _ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = hash_words(part.column("text"))
                rows = part.num_rows
                counts, keys = np.zeros(rows, np.int64), np.zeros((rows, 2), np.uint64)
                signed = np.zeros((rows, size), np.uint32)
                for i in range(rows):
                    members = shingles(hashes[bounds[i] : bounds[i + 1]], near.words)
                    counts[i] = len(members)
                    if len(members):
                        keys[i] = members.sum(), mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum()
                        signed[i] = _signature(members, factors, shifts)
                banded = (signed.reshape(rows, near.bands, _ROWS) * weights).sum(axis=2)
                banded = mix(banded + np.arange(near.bands, dtype=np.uint64)).view(np.int64)
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "n_shingles": pa.array(counts),
                        "set_a": pa.array(keys[:, 0].view(np.int64)),
                        "set_b": pa.array(keys[:, 1].view(np.int64)),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(0, banded.size + 1, near.bands, dtype=np.int32), banded.ravel()
                        ),
                        "signature": pa.array([row.tobytes() for row in signed.astype(np.uint16)], pa.binary()),
                    }
                )

    return run


def _prune(near: Similarity):
    steps = near.steps()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                for c in ("signature_a", "signature_b")
            )
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for compared, least in steps:
                columns = slice(compared - _BATCH, compared)
                matches[alive] += (left[alive, columns] == right[alive, columns]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _shingle_sets(words: int, wanted: IdFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(wanted.may_hold(batch.column("id"))), "text"):
                hashes, bounds = hash_words(part.column("text"))
                sets = [shingles(hashes[a:b], words).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch({"id": part.column("id"), "shingles": pa.array(sets, pa.binary())})

    return run


def _alike(left: np.ndarray, right: np.ndarray, ratio: Fraction) -> bool:
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common * ratio.denominator >= ratio.numerator * (len(both) - common)


def _confirm(threshold: float):
    ratio = Fraction(str(threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                keep.append(_alike(left, right, ratio))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, near: Similarity = Similarity(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents whose shingle sets are alike, directly or through others.

    Words are runs of other characters than ASCII white space, with A-Z in lower
    case.  Texts that are null or without words have an empty set and link with
    nothing.  Returns a row for each row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (whether that is its own).  Rows that repeat an id are taken as one
    document with several texts.  Rows whose id is null link with nothing, have no
    component and are kept.  Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = scratch.keep(
        texts.mapInArrow(
            _sign(near),
            "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary",
        ),
        "signed",
    )
    usable = signed.where("id IS NOT NULL AND n_shingles > 0")
    firsts = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    copies = usable.join(firsts, ["set_a", "set_b"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = scratch.keep(copies.distinct(), "copies")
    sets = scratch.keep(
        usable.join(firsts.withColumnRenamed("first", "id"), ["set_a", "set_b", "id"], "left_semi")
        .dropDuplicates(["id", "set_a", "set_b"])
        .select("id", "n_shingles", "bands", "signature"),
        "sets",
    )
    links = links.union(_links(texts, sets, near, scratch))
    labels = connected(links, scratch)
    label = F.coalesce("label", "id")
    return signed.join(labels, "id", "left").select(
        F.col("id").alias(id), "n_shingles", label.alias("component_id"), F.coalesce(label == F.col("id"), F.lit(True)).alias("kept")
    )


def _links(texts: DataFrame, sets: DataFrame, near: Similarity, scratch: Scratch) -> DataFrame:
    """Links between different sets, enough to connect all that are connected."""
    buckets = sets.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")
    )
    members = scratch.keep(buckets.drop("n_shingles").join(shared.where("hub < last").drop("last"), "bucket"), "members")
    wanted = IdFilter.of(members, "id")
    shingled = scratch.keep(texts.mapInArrow(_shingle_sets(near.words, wanted), "id long, shingles binary"), "shingles")
    links = _confirmed(members.select(F.col("id").alias("a"), F.col("hub").alias("b")), sets, shingled, near, scratch)
    labelled = members.join(connected(links, scratch), "id", "left").withColumn("label", F.coalesce("label", "id"))
    apart = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    blocks = F.ceil(F.greatest(F.col("rows") / _BLOCK_ROWS, F.col("shingles") / _BLOCK_SHINGLES)).cast("int")
    paired = (
        labelled.join(apart.select("bucket"), "bucket")
        .where("rows > 2")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("id", "bucket"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
            "id", "label", "band", (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"),
        )
    )
    signed = paired.join(sets.select("id", "bands", "signature"), "id")
    close = scratch.keep(
        signed.repartition("pair").sortWithinPartitions("pair").mapInArrow(_close_in_blocks(near), signed.schema), "close"
    )
    full = close.join(shingled, "id")
    found = full.repartition("pair").sortWithinPartitions("pair").mapInArrow(_links_in_blocks(near), "a long, b long")
    return links.union(scratch.keep(found.distinct(), "links"))


def _close_pairs(near: Similarity, table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each left row of one pair of blocks, the right rows of other labels that the signatures don't rule out.

    Documents that share several bands meet in the first of them only.
    """
    steps = near.steps()
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(table), -1)
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    label, id = table.column("label").to_numpy(), table.column("id").to_numpy()
    band = table.column("band")[0].as_py()
    right = np.flatnonzero(table.column("right").to_numpy())
    for row in np.flatnonzero(table.column("left").to_numpy()):
        twice = table.column("right")[int(row)].as_py()
        alive = right[(label[right] != label[row]) & ((id[right] > id[row]) | (not twice))]
        matches = np.zeros(len(alive), np.int64)
        for compared, least in steps:
            if not len(alive):
                break
            columns = slice(compared - _BATCH, compared)
            matches += (signatures[alive, columns] == signatures[row, columns]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        if len(alive):
            alive = alive[~(bands[alive, :band] == bands[row, :band]).any(axis=1)]
        if len(alive):
            yield int(row), alive


def _close_in_blocks(near: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            wanted = np.zeros(len(table), bool)
            for start, stop in zip(bounds, bounds[1:]):
                for row, others in _close_pairs(near, table.slice(start, stop - start)):
                    wanted[start + row] = True
                    wanted[start + others] = True
            yield from table.filter(pa.array(wanted)).to_batches()

    return run


def _links_in_blocks(near: Similarity):
    ratio = Fraction(str(near.threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            links = []
            for start, stop in zip(bounds, bounds[1:]):
                group = table.slice(start, stop - start)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
                label, id = group.column("label").to_numpy().copy(), group.column("id").to_pylist()
                for row, others in _close_pairs(near, group):
                    for other in others:
                        if label[row] != label[other] and _alike(sets[row], sets[other], ratio):
                            links.append((id[row], id[other]))
                            label[label == label[other]] = label[row]
            yield pa.record_batch({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, shingled: DataFrame, near: Similarity, scratch: Scratch) -> DataFrame:
    """The pairs whose full sets are alike, after pruning by signature."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select(*(F.col(c).alias(end if c == "id" else f"{c}_{end}") for c in table.columns))

    signatures = sets.select("id", "n_shingles", "signature")
    alike = F.least("n_shingles_a", "n_shingles_b") >= F.lit(near.threshold - 1e-9) * F.greatest("n_shingles_a", "n_shingles_b")
    survivors = (
        pairs.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b").where(alike).select("a", "b", "signature_a", "signature_b")
    ).mapInArrow(_prune(near), "a long, b long")
    survivors = scratch.keep(survivors.distinct(), "survivors")
    checked = survivors.join(side(shingled, "a"), "a").join(side(shingled, "b"), "b").select("a", "b", "shingles_a", "shingles_b")
    return scratch.keep(checked.mapInArrow(_confirm(near.threshold), "a long, b long").distinct(), "confirmed")
