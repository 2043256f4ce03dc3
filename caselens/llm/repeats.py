"""Finding where fixed-length runs of symbols recur in a corpus, for words and bytes alike.

Comparing all runs would shuffle the corpus many times over. Instead each run of ``length``
symbols names an anchor: of the ``gram``-symbol hashes inside it, the place of the smallest.
Equal runs have equal anchors at equal places, so only runs whose anchor's hash recurs can
recur themselves. Sets of recurring hashes are stored as sorted arrays that workers map into
memory, in a folder that all executors mount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselens.llm.common import saved
from caselens.llm.language_model import MIX
from caselens.llm.shard_files import ShardFiles, store_arrays

#: Bits that hold a place in the arrays handled at once.
PLACE_BITS = np.uint64(32)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * MIX) ^ b
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


def run_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive symbols, put together from runs of powers of two."""
    power, size, whole, done = symbols.astype(np.uint64), 1, None, 0
    while n:
        if n & 1:
            whole = power if whole is None else mixed(whole[:max(0, len(power) - done)], power[done:])
            done += size
        n >>= 1
        if n:
            power = mixed(power[:-size], power[size:])
            size *= 2
    return whole


def least_of_runs(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each n consecutive values."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:]) if n > size else values


@dataclass
class Runs:
    """The runs inside the texts of one array of symbols, as places, and the anchor of each."""
    place: np.ndarray
    anchor: np.ndarray
    grams: np.ndarray


def anchored_runs(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Runs:
    """``ends`` are the ends of the texts that ``symbols`` holds one after the other."""
    if len(symbols) < length:
        return Runs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    grams = run_hashes(symbols, gram)
    # Ties go to the last place, which depends on the run's content alone.
    last = np.uint64(len(grams))
    ranked = (grams >> PLACE_BITS << PLACE_BITS) | (last - np.arange(len(grams), dtype=np.uint64))
    anchor = (last - (least_of_runs(ranked, length - gram + 1) & np.uint64((1 << 32) - 1))).astype(np.int64)
    text_end = np.repeat(ends, np.diff(ends, prepend=0))
    place = np.flatnonzero(np.arange(len(anchor)) + length <= text_end[:len(anchor)])
    return Runs(place, anchor[place], grams)


@dataclass
class HashSet(ShardFiles):
    """Hashes stored in one sorted array per shard."""
    size: int = 0

    def has(self, keys: np.ndarray) -> np.ndarray:
        keys, back = np.unique(keys, return_inverse=True)
        return self.find(keys)[0][back]


def dealt(keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard with its keys; keys that occur more than once are sent twice."""
    keys, n = np.unique(keys, return_counts=True)
    keys = np.concatenate([keys, keys[n > 1]])
    shard = keys % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(bounds))
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(
        [keys[order[bounds[s]:bounds[s + 1]]].tobytes() for s in full], pa.binary())], ["shard", "keys"])


def recurring(docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], folder: str, name: str,
              shards: int) -> HashSet:
    """Store the hashes that ``hashes`` gives more than once for all rows of ``docs`` together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for keys in hashes(batch):
                held.append(keys)
                if sum(map(len, held)) >= 2_000_000:
                    yield dealt(np.concatenate(held), shards)
                    held.clear()
        if any(map(len, held)):
            yield dealt(np.concatenate(held), shards)

    def merge(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]))
        keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        store_arrays(folder, f"{name}-{table.column('shard')[0].as_py()}", keys=keys)
        return pa.table({"shard": table.column("shard")[:1], "size": [len(keys)]})

    sizes = saved(docs.mapInArrow(run, "shard bigint, keys binary").groupBy("shard").applyInArrow(merge, "shard bigint, size bigint"),
                  name).collect()
    return HashSet(folder, name, shards, frozenset(r.shard for r in sizes), size=sum(r["size"] for r in sizes))


def covered(place: np.ndarray, length: int, size: int) -> np.ndarray:
    """True for each of ``size`` symbols that a run at one of the places covers."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, place, 1)
    np.add.at(change, place + length, -1)
    return np.cumsum(change[:-1]) > 0
