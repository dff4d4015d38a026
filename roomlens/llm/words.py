"""Hashes of the words of whole Arrow text columns, without a Python object per word.

A word is a run of bytes that are no separators.  Its hash is the polynomial
sum of its bytes' codes, read off running sums over the text, then mixed.  Equal
words have equal hashes in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_WINDOW = 1 << 20
_DOCS_PER_SLICE_BYTES = 8 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_WORD_ASCII = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def byte_codes(separators: bytes) -> np.ndarray:
    """A code for each byte, 0 for separators; A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def value_offsets(values: pa.Array) -> np.ndarray:
    """Where the bytes of each row of a text or binary column start; one more for the end."""
    wide = values.cast(pa.large_binary())
    return np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]


def joined(values: pa.Array) -> bytes:
    """All values of a large binary column in one."""
    offsets = value_offsets(values)
    return values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes() if offsets[-1] > offsets[0] else b""


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, prefix: int | None = None, suffix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each row's words among them.

    With ``prefix`` or ``suffix``, only so many first or last bytes of each word count.
    """
    data, offsets = text_buffers(texts)
    codes, hashes, places = byte_codes(separators), [], []
    at, end, window = int(offsets[0]), int(offsets[-1]), _WINDOW
    while at < end:
        stop = min(at + window, end)
        code = codes[data[at:stop]]
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        if stop < end:  # end the window where no word is cut
            gaps = np.flatnonzero(code == 0)
            cut = max(int(gaps[-1]) + 1 if len(gaps) else 0, int(edges[-1]) if len(edges) else 0)
            if cut == 0:
                window *= 2
                continue
            code, edges = code[:cut], edges[edges < cut]
            stop = at + cut
        word = code != 0
        opens = np.empty(len(code) + 1, bool)
        opens[0], opens[-1] = True, True
        np.logical_not(word[:-1], out=opens[1:-1])
        opens[edges] = True
        first = np.flatnonzero(word & opens[:-1])
        closes = np.ones(len(code), bool)
        closes[:-1] = opens[1:-1] | ~word[1:]
        closes[edges[edges > 0] - 1] = True
        last = np.flatnonzero(word & closes)
        if prefix is not None:
            last = np.minimum(last, first + prefix - 1)
        if suffix is not None:
            first = np.maximum(first, last - suffix + 1)
        up, down = _powers(1 << max(20, (len(code) - 1).bit_length()))
        sums = np.cumsum(code * up[: len(code)])
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        hashes.append(mix((sums[last] - before) * down[first]))
        places.append(first + at)
        at, window = stop, _WINDOW
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def slices(batch: pa.RecordBatch, column: str, size: int = _DOCS_PER_SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``size`` bytes of text or binary values, or one longer row, to bound memory."""
    offsets = value_offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
