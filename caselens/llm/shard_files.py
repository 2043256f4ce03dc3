"""Sorted arrays in files that workers map into memory, one set of files per shard.

The folder must be mounted on all executors under one path. Which shards were written is part
of ``ShardFiles``, so a file that a worker can't see is an error and never counts as empty.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.session import run_folder

#: Text whose arrays make up one shard.
SHARD_BYTES = 64 << 20


def mounted_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """The path under which all executors see ``folder``; by default a new one in the shared checkpoint folder."""
    url = urlparse(folder or run_folder(spark, label))
    if url.scheme not in ("", "file"):
        raise ValueError(f"{url.geturl()} can't be mapped into memory; name a folder that all executors mount")
    return url.path


def shard_count(docs: DataFrame, column: str = "text", shard_bytes: int = SHARD_BYTES) -> int:
    """As many shards as the texts need for none to grow with the corpus, but not fewer than shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_bytes))


def store_arrays(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays under final names only when complete, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    for key, values in arrays.items():
        part = f"{folder}/{uuid.uuid4().hex}.part"
        with open(part, "wb") as file:
            np.save(file, values)
        os.replace(part, f"{folder}/{name}.{key}.npy")


@dataclass
class ShardFiles:
    """The arrays ``<name>-<shard>.<column>.npy`` of the shards in ``written``; ``keys`` is their sorted column."""
    folder: str
    name: str
    shards: int
    written: frozenset[int]
    maps: dict[tuple[int, str], np.ndarray] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"maps": {}}

    def column(self, shard: int, column: str) -> np.ndarray:
        """One array of a shard that was written."""
        if (shard, column) not in self.maps:
            path = f"{self.folder}/{self.name}-{shard}.{column}.npy"
            try:
                self.maps[shard, column] = np.load(path, mmap_mode="r")
            except FileNotFoundError:
                raise FileNotFoundError(f"{path} isn't visible here; spark.checkpoint.dir, or the folder given, must be "
                                        "mounted on all executors") from None
        return self.maps[shard, column]

    def find(self, keys: np.ndarray, *columns: str, shard: np.ndarray | None = None) -> list[np.ndarray]:
        """For each key whether it is there, then its values in ``columns``; 0 where it is absent.

        A key lies in the shard that ``shard`` says, or in that of its remainder.
        """
        shard = (keys % np.uint64(self.shards)).astype(np.int64) if shard is None else shard
        out = [np.zeros(len(keys), bool), *(np.zeros(len(keys), np.int64) for _ in columns)]
        order = np.lexsort((keys, shard))
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(bounds)):
            if s not in self.written or not len(there := self.column(s, "keys")):
                continue
            mine = order[bounds[s]:bounds[s + 1]]
            at = np.minimum(np.searchsorted(there, keys[mine]), len(there) - 1)
            hit = there[at] == keys[mine]
            out[0][mine] = hit
            for values, column in zip(out[1:], columns):
                values[mine[hit]] = self.column(s, column)[at[hit]]
        return out
