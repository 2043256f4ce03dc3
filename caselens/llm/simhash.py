"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has bit i set if more than half of its shingle hashes do. Two
fingerprints are linked if at most ``RADIUS`` bits differ; linked documents and all they
reach form one group.

Of ``RADIUS + 1`` equal blocks of bits, two linked fingerprints agree in at least one. So
the distinct fingerprints are dealt into shards by each block's value, and each shard gets
a BK-tree: children are keyed by their distance to the parent, and a search follows only the
keys within the radius of its own distance. The trees of all shards in a task are built
and searched together, level by level, as arrays. A shard holding very many fingerprints is
cut into parts, and each pair of parts becomes a task of its own, so neither memory nor a
single task grows with the largest group of copies. Each tree returns one link for each
fingerprint to its smallest connection, not all pairs.

Defined results for odd rows: a null text has no words, and a text without words has
fingerprint zero, linked like any other; a text of fewer words than a shingle is one shingle;
repeated rows each get their row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import connected_components, free_name, read_table, saved

SHINGLE, RADIUS, SEED = 3, 3, 42
#: Fingerprints in a part of a shard, and pairs of query and node looked at together.
PART_ROWS, FRONTIER = 4096, 1_000_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(raw: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text over XXH64 hashes of its word shingles."""
    words = (raw or b"").translate(LOWER).split()
    if not words:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                       for i in range(max(1, len(words) - shingle + 1))], ">u8")
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(65_536, len(hashes), 65_536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint as bigint) for each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(raw, shingle) for raw in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, fingerprint bigint"))


def bk_links(shard: np.ndarray, prints: np.ndarray, in_tree: np.ndarray, asks: np.ndarray,
             radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the index of the first one that it is connected to in its shard.

    Rows are sorted by shard. Those with ``in_tree`` make up the shard's tree, which is
    searched for each row with ``asks``.
    """
    label = np.arange(len(prints))
    tree = np.flatnonzero(in_tree)
    _, first, of = np.unique(shard[tree], return_index=True, return_inverse=True)
    roots = dict(zip(shard[tree][first].tolist(), tree[first].tolist()))
    keys, children = [], []
    at, waiting = tree[first][of], tree
    while True:  # one level of all trees at a time
        below = waiting != at
        waiting, at = waiting[below], at[below]
        if not len(waiting):
            break
        key = at * 65 + np.bitwise_count(prints[waiting] ^ prints[at])
        found, first, of = np.unique(key, return_index=True, return_inverse=True)
        keys.append(found)
        children.append(waiting[first])
        at = waiting[first][of]
    keys, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, children))
    order = np.argsort(keys)
    keys, children = keys[order], children[order]

    queries = np.flatnonzero(asks)
    start = np.array([roots.get(s, -1) for s in shard[queries].tolist()], np.int64)
    queries, start = queries[start >= 0], start[start >= 0]
    largest = int(np.unique(shard[tree], return_counts=True)[1].max(initial=1))
    step = max(1, FRONTIER // largest)
    for begin in range(0, len(queries), step):
        asking, node = queries[begin:begin + step], start[begin:begin + step]
        while len(asking):
            far = np.bitwise_count(prints[asking] ^ prints[node]).astype(np.int64)
            near = far <= radius
            _connect(label, asking[near], node[near])
            low = np.searchsorted(keys, node * 65 + np.maximum(far - radius, 0))
            n = np.searchsorted(keys, node * 65 + np.minimum(far + radius, 64), "right") - low
            asking = np.repeat(asking, n)
            node = children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(asking))]
    return label


def _connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the connected indices a, b and all that share their labels the smallest label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Rows sorted by ``column``, in tables of some ``rows`` or more that don't cut a value's rows."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            values = table.column(column).to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                count = len(values) - cut
    if count:
        yield pa.Table.from_batches(held)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (fingerprint) within ``radius`` bits."""
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    shards = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fingerprint", a), 64 - (b - a)))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))))).alias("shard"))
    sizes = shards.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") / part_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (shards.join(sizes, "shard").withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     "fingerprint", (F.col("own") <= F.col("other")).alias("in_tree"),
                     (F.col("own") >= F.col("other")).alias("asks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 50_000):
            task, values, in_tree, asks = (table.column(i).to_numpy() for i in range(4))
            label = bk_links(task, values.view(np.uint64), in_tree, asks, radius)
            linked = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], ["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the document's group, itself included.
    """
    prints = saved(with_fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius), "fingerprint-links")
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"])
    least = grouped.groupBy("root").agg(F.min("first_id").alias("least_id"))
    groups = saved(grouped.join(least, "root").select("fingerprint", "least_id"), "fingerprint-groups")
    firsts = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(firsts, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of its smallest doc_id.

    Rows that share a doc_id are one document.
    """
    name = free_name(docs, "first_id")
    first = near_duplicates(docs, shingle, radius).select(F.col("component_id").alias(name)).distinct()
    return docs.join(first, docs["doc_id"] == F.col(name), "left_semi").dropDuplicates(["doc_id"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal and the smallest doc_id of its group."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
