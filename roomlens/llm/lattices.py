"""The best and second-best paths through the lattices of many words at once.

The pieces are a trie in two arrays: a node's child for a character lies at the node's base
plus the character's code, if that place names the node as its parent.  So all words take a
step through the trie, and later through their lattices, in a few array operations.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np

_LONGEST = 64
_WORDS = 20_000

Top = tuple[float, bytes, float]


class Lattices:
    """Paths along ``pieces``: a score and an id for each text."""

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        prefixes = {text[:k] for text in pieces for k in range(len(text) + 1)}
        children: dict[str, list[str]] = {}
        for text in prefixes - {""}:
            children.setdefault(text[:-1], []).append(text)
        alphabet = sorted(set("".join(pieces)))
        codes = {character: code for code, character in enumerate(alphabet, 1)}  # 0 leads nowhere
        self._codes = np.zeros(0x110000, np.int32)
        self._codes[[ord(character) for character in alphabet]] = range(1, len(codes) + 1)
        self._alone = {character for character in alphabet if character in pieces}
        room = 4 * len(prefixes)
        size = room + len(codes) + 1
        self._base, self._parent = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self._score, self._id = np.full(size, np.nan), np.zeros(size, np.int32)
        draw, places, taken = random.Random(1), {"": 0}, {0}
        for text in sorted(children, key=lambda text: (len(text), -len(children[text]), text)):
            steps = [codes[child[-1]] for child in children[text]]
            base = draw.randrange(room)
            while not taken.isdisjoint([base + step for step in steps]):
                base = draw.randrange(room)
            self._base[places[text]] = base
            for child, step in zip(children[text], steps):
                places[child] = base + step
                self._parent[base + step] = places[text]
            taken.update([base + step for step in steps])
        for text, (score, id) in pieces.items():
            self._score[places[text]], self._id[places[text]] = score, id

    def tops(self, words: Iterable[str]) -> dict[str, Top]:
        """Score and ids of each word's best path, and how much worse the next one is.

        Leaves out long words and those with a character that is no piece.
        """
        short = sorted((word for word in words if len(word) <= _LONGEST and self._alone.issuperset(word)), key=len, reverse=True)
        found: dict[str, Top] = {}
        for start in range(0, len(short), _WORDS):
            some = short[start : start + _WORDS]
            found.update(zip(some, self._search(some)))
        return found

    def _arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each piece in the text starts and ends, and its node."""
        starts, nodes, arcs, size = np.flatnonzero(codes), np.int32(0), [], 0
        while len(starts):
            places = self._base[nodes] + codes[starts + size]
            on = np.flatnonzero(self._parent[places] == nodes)
            starts, nodes, size = starts[on], places[on], size + 1
            whole = np.flatnonzero(~np.isnan(self._score[nodes]))
            arcs.append((starts[whole], starts[whole] + size, nodes[whole]))
        return tuple(map(np.concatenate, zip(*arcs)))

    def _search(self, words: list[str]) -> list[Top]:
        """Forward from the first characters of all words to the second ones and so on, then back along the best paths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        codes = self._codes[np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)]
        codes[ends] = 0
        starts, stops, nodes = self._arcs(codes)
        step = (np.arange(len(codes)) - np.repeat(ends - sizes, sizes + 1)).astype(np.uint8)[starts]
        order = np.argsort(step, kind="stable")
        starts, stops, nodes = starts[order], stops[order], nodes[order]
        scores, bounds = self._score[nodes], np.cumsum(np.bincount(step, minlength=1))
        first, second = np.full(len(codes), -np.inf), np.full(len(codes), -np.inf)
        first[ends - sizes] = 0
        back = np.zeros(len(codes), np.int64)
        for low, high in zip([0, *bounds], bounds):  # arcs from one step have different ends
            start, stop, score = starts[low:high], stops[low:high], scores[low:high]
            value, best = first[start] + score, first[stop]
            better = value > best
            second[stop] = np.where(better, np.maximum(best, second[start] + score), np.maximum(second[stop], value))
            first[stop] = np.maximum(best, value)
            back[stop[better]] = np.arange(low, high)[better]
        used, place, opens = np.zeros(len(codes), bool), ends, ends - sizes
        while len(place):
            used[place] = True
            place = starts[back[place]]
            on = place > opens
            place, opens = place[on], opens[on]
        ids = self._id[nodes[back[used]]].astype("<i4").tobytes()
        cuts = (4 * np.cumsum(used)[ends]).tolist()
        paths = [ids[start:stop] for start, stop in zip([0, *cuts], cuts)]
        return list(zip(first[ends].tolist(), paths, (first[ends] - second[ends]).tolist()))
