"""Text quality grades from ordinal regression on hashed words.

A document has one score, a weighted sum of its hashed words.  Ordered thresholds
cut the score into grades (the cumulative logit model): the chance of a grade
above k is logistic(score - threshold k).  All grades share the word weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import NOT_WORD_ASCII, WHITE_SPACE, hash_words, mix, slices

_BUCKET_BITS = 22
_SHAPES = 8
_LEAST_TEXTS = 10
_SLICE_BYTES = 1 << 18
_FORMS = (
    {"separators": NOT_WORD_ASCII},
    {"separators": NOT_WORD_ASCII, "prefix": 4},
    {"separators": WHITE_SPACE, "suffix": 2},
    {"separators": WHITE_SPACE},
)


@dataclass(frozen=True)
class GradeModel:
    """Word weights by hash bucket, and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per document, the chance of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every feature of whole texts.

    Bare words and word beginnings count by presence: one insult weighs the same in a
    short text and in a long one.  Words with the marks that stick to them, and
    their ends, count by their share of the text, as do repeated and distinct words.
    """
    rows, buckets, values = [], [], []
    count = len(texts)
    for form, options in enumerate(_FORMS):
        hashes, bounds = hash_words(texts, **options)
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(count), sizes)
        bucket = (mix(hashes + np.uint64(form)) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
        pairs, times = np.unique(owner << _BUCKET_BITS | bucket, return_counts=True)
        row = pairs >> _BUCKET_BITS
        rows.append(row)
        buckets.append((pairs & ((1 << _BUCKET_BITS) - 1)) + _SHAPES)
        share = times / np.maximum(sizes, 1)[row]
        values.append(np.sqrt(share) * 2 if options["separators"] == WHITE_SPACE else np.full(len(row), 0.5))
    most = np.zeros(count)
    np.maximum.at(most, row, share)
    distinct = np.bincount(row, minlength=count) / np.maximum(sizes, 1)
    for k, shape in enumerate((np.ones(count), distinct, most, sizes == 0)):
        rows.append(np.arange(count))
        buckets.append(np.full(count, k))
        values.append(np.asarray(shape, float))
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(values)


def _common_features(texts: pa.ChunkedArray, least: int) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """The buckets that occur at least so often, and their features in all texts.

    A feature has its row in its part of the texts and its place among the common buckets.  The
    last value has each part's rows and features.  Features are found twice, to count them and
    then to keep the common ones, which lie in one array of just their number.
    """
    parts = [s.column("text") for batch in pa.table({"text": texts}).to_batches() for s in slices(batch, "text", _SLICE_BYTES)]
    times = np.zeros((1 << _BUCKET_BITS) + _SHAPES, np.int32)
    for part in parts:
        np.add.at(times, features(part)[1], 1)
    used = np.flatnonzero(times >= least)
    found = np.empty(times[used].sum(), [("row", np.int32), ("column", np.int32), ("value", np.float32)])
    column_of = times
    column_of.fill(-1)
    column_of[used] = np.arange(len(used))
    bounds, first, start = [], 0, 0
    for part in parts:
        row, bucket, value = features(part)
        column = column_of[bucket]
        kept = column >= 0
        stop = start + np.count_nonzero(kept)
        for name, values in (("row", row), ("column", column), ("value", value)):
            found[name][start:stop] = values[kept]
        bounds.append((slice(first, first + len(part)), slice(start, stop)))
        first, start = first + len(part), stop
    return used, found, bounds


def _fit(texts: pa.ChunkedArray, grades: np.ndarray, levels: int, rounds: int, penalty: float) -> GradeModel:
    """Adam on the whole sample's penalised log-likelihood; thresholds are kept in order by positive gaps.

    Every sum runs over one part of the texts at a time.
    """
    used, found, bounds = _common_features(texts, min(_LEAST_TEXTS, len(grades) // 20 + 1))
    count = len(grades)
    above = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(above / (1 - above))
    gaps = np.log(np.maximum(np.diff(first), 1e-2))
    state = np.concatenate([np.zeros(len(used)), first[:1], gaps])
    speed, power = np.zeros_like(state), np.zeros_like(state)
    index = np.arange(count)
    for step in range(1, rounds + 1):
        weights, start, gaps = state[: len(used)], state[len(used)], np.exp(state[len(used) + 1 :])
        thresholds = start + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.empty(count)
        for rows, places in bounds:
            part = found[places]
            scores[rows] = np.bincount(part["row"], weights[part["column"]] * part["value"], rows.stop - rows.start)
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -40, 40)))
        full = np.hstack([np.ones((count, 1)), tail, np.zeros((count, 1))])
        chance = np.maximum(full[index, grades] - full[index, grades + 1], 1e-12)
        slope = full * (1 - full)
        d_score = (slope[index, grades] - slope[index, grades + 1]) / chance
        d_threshold = np.zeros((count, levels + 1))
        d_threshold[index, grades] -= slope[index, grades] / chance
        d_threshold[index, grades + 1] += slope[index, grades + 1] / chance
        by_threshold = d_threshold[:, 1:-1].mean(axis=0)
        from_end = np.cumsum(by_threshold[::-1])[::-1]
        by_weight = np.zeros(len(used))
        for rows, places in bounds:
            part = found[places]
            np.add.at(by_weight, part["column"].astype(np.intp), part["value"] * d_score[rows][part["row"]])
        rise = np.concatenate(
            [
                by_weight / count - penalty * weights,
                from_end[:1],
                from_end[1:] * gaps,
            ]
        )
        speed = 0.9 * speed + 0.1 * rise
        power = 0.99 * power + 0.01 * rise**2
        state = state + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    table = np.zeros((1 << _BUCKET_BITS) + _SHAPES, np.float32)
    table[used] = state[: len(used)]
    return GradeModel(table, state[len(used)] + np.concatenate([[0], np.cumsum(np.exp(state[len(used) + 1 :]))]))


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    levels: int,
    id: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    sample: int = 12_000,
    rounds: int = 150,
    penalty: float = 1e-4,
) -> GradeModel:
    """Fits the model in one task on at most ``sample`` rated documents, chosen by the hash of their id.

    Grades run from 0 to ``levels`` - 1; ratings that are null or outside, or whose id is
    null, are passed over.  Null texts count as empty, and of rows that repeat an id one
    text counts.  Without any rated document all grades are equally likely for every text.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            model = _fit(table.column("text"), table.column("grade").to_numpy(), levels, rounds, penalty)
            yield pa.record_batch(
                {"weights": pa.array([model.weights.tobytes()]), "thresholds": pa.array([model.thresholds.tobytes()])}
            )

    usable = ratings.select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade"))
    usable = usable.where(F.col("id").isNotNull() & F.col("grade").between(0, levels - 1))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "grade").limit(sample)
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rated = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("grade").alias("grade"))
    chosen = rated.select("text", "grade").coalesce(1)
    found = chosen.mapInArrow(fit, "weights binary, thresholds binary").first()
    if found is None:
        even = np.arange(1, levels) / levels
        return GradeModel(np.zeros((1 << _BUCKET_BITS) + _SHAPES, np.float32), np.log(even / (1 - even)))
    return GradeModel(np.frombuffer(found.weights, np.float32), np.frombuffer(found.thresholds, np.float64))


def grade_texts(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Adds ``expected_grade`` and ``tail_probabilities`` (of a grade above 0, above 1, ...) to every row.

    The whole text counts.  Null and empty texts get the grade of a text without words.
    Columns of ``docs`` that have these names are replaced.
    """

    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch({"text": texts}), "text", _SLICE_BYTES):
            row, bucket, value = features(part.column("text"))
            scores = np.bincount(row, model.weights[bucket] * value, minlength=part.num_rows)
            out.extend(model.tails(scores))
        return pa.array(out, pa.list_(pa.float64()))

    graded = docs.withColumn("tail_probabilities", tails(F.col(text)))
    return graded.withColumn("expected_grade", F.aggregate("tail_probabilities", F.lit(0.0), lambda a, b: a + b))
