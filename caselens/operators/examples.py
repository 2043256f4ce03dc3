"""Training examples packed into sparse blocks, and the pass over them that every solver shares.

A block holds many documents: their labels, their distinct dictionary positions one after the
other, and a checksum of each id that decides which fits a document takes part in. A pass
evaluates any number of weight vectors at once. Each task adds up its own blocks' losses and
gradients, so that only vectors as long as the dictionary are exchanged, however many documents
there are.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.session import run_folder
from caselens.sources.storage import written_once

#: Positions in one block, whose arrays then fit a core's cache, and numbers in one row of a task's sums.
BLOCK_POSITIONS, ROW_NUMBERS = 1 << 16, 1 << 16
#: As many numbers of all tasks together the driver adds up by itself in a pass.
DIRECT_NUMBERS = 1 << 22
BLOCKS = "doc_ids array<string>, keys binary, labels binary, sizes binary, positions binary"

#: Which documents a fit uses, given the CRC-32 of their ids.
Chosen = Callable[[np.ndarray], np.ndarray]
Bytes = bytes | pa.Buffer


def everyone(keys: np.ndarray) -> np.ndarray:
    return np.ones(len(keys), bool)


def narrowed(positions: np.ndarray) -> np.ndarray:
    """Positions in the smallest type that holds them, as every pass moves them all."""
    return positions.astype(np.min_scalar_type(positions.max()))


def pack_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Pack (doc_id, label, positions) rows into blocks; a document's rows are merged.

    The blocks are stored in ``folder`` (default: a new one), where a restarted run finds them,
    and from which a lost executor's part is read again.
    """
    spark = documents.sparkSession

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray]]:
        for batch in batches:
            lists = batch.column(2)
            flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, (doc_id, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                yield doc_id, label, flat[offsets[i]:offsets[i + 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            doc_ids, labels, positions = zip(*held)
            held.clear()
            columns = (np.array([zlib.crc32(d.encode()) for d in doc_ids], np.uint32), np.array(labels, np.uint8),
                       np.array([len(p) for p in positions], np.int32), narrowed(np.concatenate(positions)))
            return pa.RecordBatch.from_arrays([pa.array([doc_ids], pa.list_(pa.string())),
                                               *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                                              ["doc_ids", "keys", "labels", "sizes", "positions"])

        for (doc_id, label), same in groupby(rows(batches), itemgetter(0, 1)):
            held.append((doc_id, label, reduce(np.union1d, (positions for _, _, positions in same))))
            size += len(held[-1][2])
            if size >= BLOCK_POSITIONS:
                yield block()
                size = 0
        if held:
            yield block()

    blocks = documents.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS)
    return spark.read.schema(BLOCKS).parquet(written_once(blocks, folder or run_folder(spark, "examples")))


def pack_examples(pairs: DataFrame) -> DataFrame:
    """Pack distinct (doc_id, label, pos) rows into blocks."""
    return pack_documents(pairs.groupBy("doc_id", F.col("label").cast("int").alias("label"))
                          .agg(F.collect_list(F.col("pos").cast("int")).alias("positions")))


def block_arrays(blocks: DataFrame) -> RDD:
    """The blocks' arrays as bytes, dealt evenly to all cores."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.select("keys", "labels", "sizes", "positions").repartition(cores).rdd.map(lambda row: tuple(map(bytes, row)))


def sorted_by_fit(rows: Iterator[tuple[bytes, ...]], chosen: Sequence[Chosen]) -> Iterator[tuple[bytes, ...]]:
    """Repack blocks so that each fit in ``chosen`` takes all documents of a block or none, and passes skip what no fit takes."""
    held: dict[bytes, list[tuple[np.ndarray, ...]]] = defaultdict(list)
    sizes: Counter[bytes] = Counter()

    def block(fits: bytes) -> tuple[bytes, ...]:
        del sizes[fits]
        return tuple(np.concatenate(column).tobytes() for column in zip(*held.pop(fits)))

    for row in rows:
        whole = Block.read(*row)
        takers = np.stack([pick(whole.keys) for pick in chosen], axis=1)
        for fits in np.unique(takers, axis=0):
            mine = (takers == fits).all(axis=1)
            positions = narrowed(whole.positions[np.repeat(mine, whole.sizes)])
            held[fits.tobytes()].append((whole.keys[mine], whole.labels[mine].astype(np.uint8), whole.sizes[mine], positions))
            sizes[fits.tobytes()] += len(positions)
            if sizes[fits.tobytes()] >= BLOCK_POSITIONS:
                yield block(fits.tobytes())
    for fits in list(held):
        yield block(fits)


@contextmanager
def held_arrays(blocks: DataFrame, chosen: Sequence[Chosen] = ()) -> Iterator[RDD]:
    """Keep the blocks' arrays with the executors while a solver passes over them many times.

    They are kept as Python reads them, so that a pass neither plans a query nor converts rows.
    With ``chosen``, what the solver's fits use, documents are sorted by the fits that take them.
    """
    arrays = block_arrays(blocks)
    if chosen:
        arrays = arrays.mapPartitions(lambda rows: sorted_by_fit(rows, chosen))
    arrays.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield arrays
    finally:
        arrays.unpersist()


@dataclass
class Block:
    """One block's documents in arrays; ``positions`` holds ``sizes`` distinct positions of each, never none."""
    keys: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    positions: np.ndarray

    @classmethod
    def read(cls, keys: Bytes, labels: Bytes, sizes: Bytes, positions: Bytes) -> Block:
        """Arrays over the given memory, but for the positions, which index fastest in the machine's own type."""
        sizes = np.frombuffer(sizes, np.int32)
        ends = np.cumsum(sizes, dtype=np.int64)
        return cls(np.frombuffer(keys, np.uint32), np.frombuffer(labels, np.uint8).astype(float), sizes, ends - sizes,
                   np.frombuffer(positions, f"u{len(positions) // ends[-1]}").astype(np.intp))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        # No position lies outside the dictionary; "clip" saves the check.
        return np.add.reduceat(weights.take(self.positions, mode="clip"), self.starts)

    def sums(self, values: np.ndarray, k: int) -> np.ndarray:
        """For each position the sum of its documents' ``values``."""
        return np.bincount(self.positions, np.repeat(values, self.sizes), k)


def sigmoid(z: np.ndarray) -> np.ndarray:
    """1 / (1 + e^-z), evaluated on the side where the exponent is not positive."""
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0, e) / (1.0 + e)


@dataclass
class Terms:
    """One fit's sums over its documents: number, label-1 documents, loss, gradient and, if asked for, the loss's curvature per weight."""
    documents: int
    positives: int
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray | None


def data_terms(blocks: DataFrame | RDD, weights: Sequence[np.ndarray], chosen: Sequence[Chosen] | None = None,
               curved: bool = True) -> list[Terms]:
    """Evaluate each of ``weights`` on the documents that its entry in ``chosen`` picks, in one pass.

    Only the sums return to the driver: one number per dictionary position and fit, or two with the curvature
    (``curved``). They come straight from each task, unless they are so many that they are added up before.
    """
    k, chosen = len(weights[0]), chosen or [everyone] * len(weights)
    width = 3 + (1 + curved) * k
    arrays = block_arrays(blocks) if isinstance(blocks, DataFrame) else blocks
    shared = arrays.context.broadcast(np.stack(weights))

    def run(rows: Iterator[tuple[bytes, ...]]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros((len(chosen), width))
        for row in rows:
            block = Block.read(*row)
            for w, pick, out in zip(shared.value, chosen, total):
                used = pick(block.keys)
                if not used.any():
                    continue
                z = block.margins(w)
                chance = sigmoid(z)
                loss = np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - block.labels * z
                out[:3] += used.sum(), block.labels[used].sum(), loss[used].sum()
                out[3:3 + k] += block.sums((chance - block.labels) * used, k)
                if curved:
                    out[3 + k:] += block.sums(chance * (1 - chance) * used, k)
        yield from enumerate(np.split(total.ravel(), range(ROW_NUMBERS, total.size, ROW_NUMBERS)))

    total = np.zeros(len(weights) * width)
    sums = arrays.mapPartitions(run)
    if total.size * arrays.getNumPartitions() > DIRECT_NUMBERS:
        sums = sums.reduceByKey(np.add, -(-total.size // ROW_NUMBERS))
    try:
        for part, numbers in sums.collect():
            total[part * ROW_NUMBERS:][:len(numbers)] += numbers
    finally:
        shared.destroy()
    return [Terms(int(t[0]), int(t[1]), float(t[2]), t[3:3 + k], t[3 + k:] if curved else None) for t in total.reshape(-1, width)]
