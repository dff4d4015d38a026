"""Whole groups of rows out of a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that cut no run of equal keys, each with the bounds of its runs.

    The partition must be sorted by ``key``, a column without nulls.  Only the run
    that a batch leaves open is held back for the next one.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        fresh = bool(held) and held[-1].column(key)[-1].as_py() != keys[0]
        if len(changes) or fresh:
            cut = int(changes[-1]) if len(changes) else 0
            yield _bounded(held + [batch.slice(0, cut)], key)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield _bounded(held, key)


def _bounded(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
