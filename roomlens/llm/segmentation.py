"""The N best segmentations of texts into the pieces of a SentencePiece model, and back.

Each word is a lattice of vocabulary pieces.  A forward Viterbi pass gives every position
the best score of reaching it, and shows what the word's second-best path costs.  Where that
is among the least of the text, an A* search from the end uses those scores as exact
heuristics, so it leaves the lattice with the best paths in order and no detours.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice, product
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.lattices import Lattices, Top
from roomlens.llm.words import joined, slices

_BLANK = "▁"  # the sign that stands for a blank in pieces
_KNOWN_WORDS = 200_000
_FEW_WORDS = 100  # searched one by one
_ROWS = 500

Path = tuple[float, bytes]


class Segmenter:
    """Encodes and decodes with the pieces and scores of a serialized SentencePiece model.

    Texts are cut where no piece can cross: before each run of blanks, which goes with the word
    behind it, and between letters or digits and other marks, unless a text has one of the few
    pieces that join these.  Characters that no piece covers, and the sign that stands for a blank, are
    written as bytes.
    """

    def __init__(self, model: bytes, best: int = 4):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        usual = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        texts = {i: vocabulary.id_to_piece(i).replace(_BLANK, " ") for i in usual}
        self.pieces: dict[str, tuple | None] = {text[:k]: None for text in texts.values() for k in range(1, len(text))}
        self.pieces |= {text: (vocabulary.get_score(i), array("i", [i]).tobytes()) for i, text in texts.items()}
        self.lattices = Lattices({text: (vocabulary.get_score(i), i) for i, text in texts.items()})
        self.covered: set[str] = set()
        self.bytes = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.worst = -2.0 * len(texts)  # below any usual piece, so that bytes are the last resort
        written = {i: text.encode() for i, text in texts.items()} | {i: bytes([value]) for value, i in self.bytes.items()}
        self.written = pa.array(map(written.get, ids), pa.large_binary())
        crossing = any(" " in text.lstrip(" ") for text in texts.values())
        self.words = re.compile("(?s:.+)" if crossing else " *[^ ]+| +").findall
        self.parts = re.compile(r" *[^\W_]+| *(?:[^\w ]|_)+| +").findall
        mixed = [re.escape(text) for text in texts.values() if len(self.parts(text)) > 1]
        self.mixed = re.compile("|".join(mixed) or r"(?!)").search
        self.best = best
        self.top = lru_cache(maxsize=_KNOWN_WORDS)(self._top)
        self.paths = lru_cache(maxsize=_KNOWN_WORDS // 10)(self._paths)

    def _cover(self, word: str) -> None:
        """Makes each character without a piece a piece of its bytes."""
        if not self.covered.issuperset(word):
            for character in set(word) - self.covered:
                if not self.pieces.get(character):
                    raw = character.encode("utf-8", "replace")
                    self.pieces[character] = self.worst * len(raw), array("i", [self.bytes[b] for b in raw]).tobytes()
                self.covered.add(character)

    def _top(self, word: str) -> Top:
        """Score and ids of the best path, and how much worse the next one is."""
        self._cover(word)
        size, piece_of = len(word), self.pieces.get
        first, second = [0.0] + [-inf] * size, [-inf] * (size + 1)
        back: list[tuple[int, bytes]] = [(0, b"")] * (size + 1)
        for start in range(size):
            score = first[start]
            for end in range(start + 1, size + 1):
                piece = piece_of(word[start:end], 0)
                if piece:
                    value = score + piece[0]
                    if value > first[end]:
                        second[end] = max(first[end], second[start] + piece[0])
                        first[end], back[end] = value, (start, piece[1])
                    elif value > second[end]:
                        second[end] = value
                elif piece == 0:
                    break  # no piece starts like this
        ids, place = [], size
        while place:
            place, piece = back[place]
            ids.append(piece)
        return first[size], b"".join(reversed(ids)), first[size] - second[size]

    def _paths(self, word: str) -> tuple[Path, ...]:
        """The best paths through the lattice of ``word``: falling score, then ids as 32-bit numbers."""
        self._cover(word)
        size = len(word)
        reach, arcs = [0.0] + [-inf] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = self.pieces.get(word[start:end], 0)
                if piece:
                    arcs[end].append((start, *piece))
                elif piece == 0:
                    break
            reach[start + 1] = max(reach[place] + score for place, score, _ in arcs[start + 1])
        found, queue, order = [], [(-reach[size], 0, size, 0.0, None)], 0
        visits = [0] * (size + 1)
        while queue and len(found) < self.best:
            _, _, place, score, tail = heapq.heappop(queue)
            visits[place] += 1
            if visits[place] > self.best:
                continue  # better ways lead through here already
            if place == 0:
                ids = []
                while tail:
                    piece, tail = tail
                    ids.append(piece)
                found.append((score, b"".join(ids)))
            for start, value, ids in arcs[place]:
                order += 1
                heapq.heappush(queue, (-(reach[start] + value + score), order, start, value + score, (ids, tail)))
        return tuple(found)

    def encode(self, text: str) -> list[Path]:
        """The best segmentations of a whole text.  An empty text has one, without pieces."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[list[Path]]:
        """The best segmentations of each text.  Each different word is searched once for all texts."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        rows = []
        for text in texts:
            text = " " + text if text else ""
            words = self.words(text) if self.mixed(text) else self.parts(text)
            rows.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        words = list(numbers)
        tops = self.lattices.tops(words) if len(words) > _FEW_WORDS else {}
        scores, ids, losses = zip(*(tops.get(word) or self.top(word) for word in words)) if words else ((), (), ())
        scores, ids, losses = np.array(scores), pa.array(ids, pa.large_binary()), np.array(losses)
        for row in rows:
            yield self._combine(words, row, scores[row].sum(), ids.take(pa.array(row)), losses[row]) if len(row) else [(0.0, b"")]

    def _combine(self, words: list[str], row: np.ndarray, top: float, ids: pa.Array, losses: np.ndarray) -> list[Path]:
        """The best segmentations of a text, given the best one of each of its words.

        All but the best differ from it in few words: those where another path costs least.
        Only these are searched for more paths.
        """
        least = np.argsort(losses, kind="stable")[: self.best - 1]
        places = least[losses[least] < inf].tolist()
        paths = [self.paths(words[row[k]]) for k in places]
        costs = [[found[0][0] - score for score, _ in found] for found in paths]
        choices = ((sum(map(list.__getitem__, costs, chosen)), chosen) for chosen in product(*(range(len(found)) for found in paths)))
        order = sorted(range(len(places)), key=places.__getitem__)
        stops = [places[k] for k in order]
        between, out = [joined(ids[start:stop]) for start, stop in zip([0, *(k + 1 for k in stops)], [*stops, len(ids)])], []
        for loss, chosen in heapq.nsmallest(self.best, choices):
            changed = [paths[k][chosen[k]][1] for k in order]
            out.append((float(top - loss), b"".join(part for pair in zip(between, [*changed, b""]) for part in pair)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of any segmentation."""
        return joined(self.written.take(pa.array(np.frombuffer(ids, "<i4")))).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def segmenter(model: bytes, best: int) -> Segmenter:
    """One per Python worker, shared by its tasks."""
    return Segmenter(model, best)


def segment(docs: DataFrame, model: bytes, best: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``best`` highest-scoring segmentations of each whole text.

    Returns a row for each: the id column, ``rank`` from 1, ``score``, ``ids`` (little-endian
    32-bit numbers) and ``exact`` (whether they decode to the text).  Null and empty texts
    have one segmentation without ids.  Short texts may have fewer than ``best``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = segmenter(model, best)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("").to_pylist()
                found = zip(part.column("id").to_pylist(), texts, shared.encode_all(texts))
                while rows := [
                    (id, rank, score, ids, shared.decode(ids) == text if rank == 1 else None)
                    for id, text, paths in islice(found, _ROWS)
                    for rank, (score, ids) in enumerate(paths, 1)
                ]:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=["id", "rank", "score", "ids", "exact"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, rank int, score double, ids binary, exact boolean").withColumnRenamed("id", id)


_TYPES = [pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.bool_()]
