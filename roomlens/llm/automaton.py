"""Byte-pair merges compiled into a deterministic automaton over tokens.

Its states say which tokens may follow the last one.  At first all bytes may follow each
other.  Each merge ``u v`` then adds a gadget: a new token ``uv`` that can stand wherever
``u`` can, with a state copied from that of ``v``, and the arc ``v`` leaves the state of
``u``.  After the last merge, exactly one path through the automaton spells a word: the
tokens that the merges, applied in order of rank, would leave.

Tokens are numbered so that those made from ``v`` by later merges follow ``v``, the newest
first.  The arcs that a gadget removes are then one range of numbers, and a state is a
short sorted list of such ranges.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np

_NUMBER_BITS = 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary files of byte-level tokenizers.

    Printable Latin-1 characters stand for themselves; the others take the code points from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenAutomaton:
    """Splits words into tokens by table look-ups, many words at a time."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        """``labels``: the bytes of each token by id.  ``merges``: left, right and merged id, by rank."""
        self.labels = list(labels)
        size = len(self.labels)
        extent, offset = [1] * size, [0] * size
        removed = [0] * len(merges)  # how many numbers from the right token on each gadget removes
        for rank in range(len(merges) - 1, -1, -1):
            left, right, merged = merges[rank]
            offset[merged] = extent[left]
            extent[left] += extent[merged]
            removed[rank] = extent[right]
        made = {merged for _, _, merged in merges}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        number, top = [-1] * size, 0
        for token in range(size):
            if token not in made and len(self.labels[token]) == 1:
                number[token] = top
                top += extent[token]
        states: list[list[int]] = [[] for _ in range(size)]
        usable = np.array([n >= 0 for n in number])
        for (left, right, merged), width in zip(merges, removed):
            if number[left] < 0 or number[right] < 0:
                raise ValueError("a merge uses a token that no earlier merge makes")
            number[merged] = number[left] + offset[merged]
            place = number[right]
            # a pair that earlier merges already keep apart never meets
            apart = any(r >> _NUMBER_BITS <= place < r & ((1 << _NUMBER_BITS) - 1) for r in states[left])
            usable[merged] = usable[left] and usable[right] and not apart
            states[merged] = states[right].copy()
            states[left].append(place << _NUMBER_BITS | place + width)
        self.number = np.array(number)
        self._compile_states(states)
        self._compile_trie(usable)
        self.sizes = np.array([len(label) for label in self.labels])

    def _compile_states(self, states: list[list[int]]) -> None:
        owner = np.repeat(np.arange(len(states)), [len(s) for s in states])
        ranges = np.fromiter((r for s in states for r in s), np.int64, len(owner))
        key = owner << _NUMBER_BITS
        first, stop = key | ranges >> _NUMBER_BITS, key | ranges & ((1 << _NUMBER_BITS) - 1)
        order = np.argsort(first)
        first, reach = first[order], np.maximum.accumulate(stop[order])
        opens = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]])) if len(first) else np.empty(0, int)
        self._first = np.concatenate([[-1], first[opens]])
        self._stop = np.concatenate([[-1], reach[np.concatenate([opens[1:] - 1, [len(reach) - 1]])] if len(opens) else []]).astype(np.int64)

    def _compile_trie(self, usable: np.ndarray) -> None:
        nodes: list[dict[int, int]] = [{}]
        ends = [-1]
        for token in np.flatnonzero(usable):
            at = 0
            for byte in self.labels[token]:
                step = nodes[at].get(byte)
                if step is None:
                    step = nodes[at][byte] = len(nodes)
                    nodes.append({})
                    ends.append(-1)
                at = step
            ends[at] = int(token)
        inner = np.cumsum([bool(n) for n in nodes]) - 1
        self._row = np.where([bool(n) for n in nodes], inner, -1).astype(np.int32)
        self._next = np.full((inner[-1] + 1, 256), -1, np.int32)
        for at, steps in enumerate(nodes):
            if steps:
                self._next[self._row[at], list(steps)] = list(steps.values())
        self._ends = np.array(ends, np.int32)

    def allowed(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each ``token`` may follow the token ``last``; -1 is the start of a word."""
        key = np.maximum(last, 0) << _NUMBER_BITS | self.number[token]
        return (self._stop[np.searchsorted(self._first, key, side="right") - 1] <= key) | (last < 0)

    def _matches(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens that occur in the words, as places of their first bytes and ids.

        ``left`` is the number of bytes from each place to its word's end.
        """
        places, tokens = [], []
        at = np.arange(len(data))
        row, depth = np.zeros(len(data), np.int32), 0
        while len(at):
            node = self._next[row, data[at + depth]]
            found = node >= 0
            at, node = at[found], node[found]
            depth += 1
            token = self._ends[node]
            ends = token >= 0
            places.append(at[ends])
            tokens.append(token[ends])
            row = self._row[node]
            more = (row >= 0) & (left[at] > depth)
            at, row = at[more], row[more]
        return np.concatenate(places), np.concatenate(tokens).astype(np.int64)

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit numbers."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        if not len(data):
            return [b""] * len(words)
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        depth = np.arange(len(data)) - starts[word]
        place, token = self._matches(data, sizes[word] - depth)
        order = np.argsort(depth[place], kind="stable")
        place, token = place[order], token[order]
        # last[p + w] is the last token of word w up to its byte p; each word has one slot more than bytes
        before = place + word[place]
        after = before + self.sizes[token]
        last = np.full(len(data) + len(words), -1, np.int64)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(depth[place]))])
        for start, stop in zip(bounds, bounds[1:]):
            part = slice(start, stop)
            follows = self.allowed(last[before[part]], token[part])
            last[after[part][follows]] = token[part][follows]
        first = starts + np.arange(len(words))
        at, owner = (first + sizes)[sizes > 0], np.flatnonzero(sizes)
        slots = []
        while len(at):
            slots.append(at)
            at = at - self.sizes[last[at]]
            more = at > first[owner]
            at, owner = at[more], owner[more]
        used = np.sort(np.concatenate(slots))
        ids = last[used].astype("<u4").tobytes()
        cuts = 4 * np.concatenate([np.searchsorted(used, first), [len(used)]])
        return [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]


def read_automaton(tokenizer: str) -> tuple[TokenAutomaton, dict[str, int]]:
    """The automaton and the special tokens of a byte-level tokenizer's JSON file, given as its content."""
    parts = json.loads(tokenizer)
    model, letters = parts["model"], byte_letters()
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    labels = [b""] * (max([*model["vocab"].values(), *special.values()]) + 1)
    for text, id in model["vocab"].items():
        labels[id] = bytes(letters[c] for c in text) if text not in special else text.encode()
    for text, id in special.items():
        labels[id] = text.encode()
    vocab = model["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return TokenAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), special
