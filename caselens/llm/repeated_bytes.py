"""Removing byte strings that recur anywhere in the corpus, by a multi-document Burrows-Wheeler transform.

Strings of ``LENGTH`` bytes that could recur are cut out as pieces around their anchors (see
``repeats``). Equal strings have equal anchors at equal places, so the pieces of an anchor,
laid below each other with their anchors in one column, show equal strings in equal columns.
Each task builds the positional transform of its pieces column by column, from the right:
every round inserts one symbol of each piece, which sorts the pieces by what follows from
that column on, and brings the common prefixes of neighbours up to date. Where a piece shares
``LENGTH`` bytes with a neighbour, the string that starts there recurs. The places found are
stored by piece, and all texts are read once more to cut them out.

Equal pieces are counted and built in once, and an anchor whose pieces are all equal needs no
comparison. A task works on chunks of whole anchors of some ``CHUNK_PIECES`` pieces. An anchor
with more than ``LARGE_ANCHOR`` pieces, such as that of a passage in a large part of the
corpus, would overfill one: the strings in its pieces are dealt out singly, by their hashes,
and those that recur are looked up in the pieces again. So no task's memory depends on how
often a passage occurs.

Defined results for odd rows: a null text has no bytes; texts shorter than ``LENGTH`` are
kept whole; repeated rows are repeats of each other. Cuts may fall inside a character, so
the kept text is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved
from caselens.llm.repeats import HashSet, Runs, anchored_runs, mixed, recurring, run_hashes
from caselens.llm.shard_files import ShardFiles, mounted_folder, shard_count, store_arrays
from caselens.llm.token_files import slices

LENGTH, GRAM = 200, 32
CHUNK_PIECES, LARGE_ANCHOR, SLICE = 10_000, 10_000, 2 << 20
SPANS = "piece bigint, begin int, stop int"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the end of each text among them."""
    raw = pc.fill_null(texts.cast(pa.binary()), b"")
    return np.frombuffer(b"".join(raw.to_pylist()), np.uint8), np.cumsum(pc.binary_length(raw).to_numpy().astype(np.int64))


def pieces(data: np.ndarray, runs: Runs, anchors: HashSet, length: int) -> tuple[np.ndarray, ...]:
    """First and last place of the runs that share a recurring anchor, the anchor's place and hash, and the piece's hash."""
    anchor, first = np.unique(runs.anchor, return_index=True)
    last = np.append(first[1:], len(runs.place)) - 1
    known = anchors.has(runs.grams[anchor])
    anchor, begin, end = anchor[known], runs.place[first[known]], runs.place[last[known]]
    if not len(begin):
        return begin, end, anchor, runs.grams[:0], runs.grams[:0]
    # A piece is shorter than two runs, so its first and last run hold all of it.
    whole = run_hashes(data, length)
    return begin, end, anchor, runs.grams[anchor], mixed(mixed(whole[begin], whole[end]), (end - begin).astype(np.uint64))


def recurring_places(texts: list[bytes], group: np.ndarray, anchor: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text the places of its ``length``-byte strings that another text of its group has in the same column.

    ``group`` is ascending; ``anchor`` is the place in each text that stands in the common column.
    """
    m, sizes = len(texts), np.array([len(t) for t in texts])
    left, right = int(anchor.max()), int((sizes - anchor).max())
    columns = np.zeros((left + right, m), np.uint8)  # 0: no text here; UTF-8 has no byte 255
    for i, text in enumerate(texts):
        begin = left - anchor[i]
        columns[begin:begin + len(text), i] = np.frombuffer(text, np.uint8) + np.uint8(1)
    order = np.arange(m)            # the texts by group and by what follows from the column on
    common = np.zeros(m, np.int32)  # how much of that each shares with the text before it
    owner, place = [], []
    for column in range(len(columns) - 1, -1, -1):
        symbol = columns[column, order]
        key = group[order] * 256 + symbol
        moved = np.argsort(key, kind="stable")
        key, before = key[moved], moved[:-1]
        same = np.flatnonzero((key[1:] == key[:-1]) & (symbol[moved[1:]] > 0))
        # What neighbours share now: this symbol, and the least that any two between them shared.
        ranges = np.stack([before[same] + 1, moved[same + 1] + 1], 1).ravel()
        least = np.minimum.reduceat(np.append(common, 0), ranges)[::2] if len(same) else common[:0]
        order, common = order[moved], np.zeros(m, np.int32)
        common[same + 1] = least + 1
        full = common >= length
        found = order[full | np.append(full[1:], False)]
        owner.append(found)
        place.append(column - left + anchor[found])
    owner, place = np.concatenate(owner), np.concatenate(place)
    by = np.lexsort((place, owner))
    return np.split(place[by], np.searchsorted(owner[by], np.arange(1, m)))


def large_anchors(found: DataFrame, folder: str, limit: int, shards: int) -> HashSet:
    """The anchors of more than ``limit`` of the pieces ``found``."""
    def twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)  # only what is given twice is stored

    return recurring(found.groupBy("anchor").count().where(F.col("count") > limit).select("anchor"), twice, folder, "large-anchors", shards)


def of_anchors(found: DataFrame, anchors: HashSet, inside: bool) -> DataFrame:
    """The pieces whose anchor is, or is not, among ``anchors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(anchors.has(batch.column(0).to_numpy().view(np.uint64)) == inside))

    return found.mapInArrow(run, found.schema)


def spans_by_hash(found: DataFrame, folder: str, length: int, shards: int) -> DataFrame:
    """(piece, begin, stop): where strings recur in the pieces ``found``, however many share an anchor."""
    def strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the text, place in it and hash of each string."""
        data, ends = text_bytes(texts)
        starts = np.diff(ends, prepend=0) - length + 1  # a piece holds one string at least
        text = np.repeat(np.arange(len(ends)), starts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
        return text, place, run_hashes(data, length)[np.append(0, ends[:-1])[text] + place]

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start, n in slices(batch.column(0), SLICE):
            yield strings(batch.column(0).slice(start, n))[2]

    known = recurring(found.select("text"), hashes, folder, "strings", shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in slices(batch.column(1), SLICE):
                text, place, keys = strings(batch.column(1).slice(start, n))
                again = known.has(keys)
                text, place = text[again], place[again]
                new = np.ones(len(text) + 1, bool)
                new[1:-1] = (np.diff(text) > 0) | (np.diff(place) > 1)
                first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, n).take(pa.array(text[first])), pa.array(place[first].astype(np.int32)),
                         pa.array((place[last] + length).astype(np.int32))], ["piece", "begin", "stop"])

    return found.select("piece", "text").dropDuplicates(["piece"]).mapInArrow(run, SPANS)


def find_repeats(found: DataFrame, folder: str, length: int, shards: int, limit: int = LARGE_ANCHOR) -> ShardFiles:
    """Store, by piece hash, which places recur in the pieces ``found`` (anchor, piece, place, text)."""
    large = large_anchors(found, folder, limit, shards)
    whole = of_anchors(found, large, False) if large.size else found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        chunk: list[tuple[int, int, int, bytes]] = []  # group, piece, anchor's place and text of what to compare
        group: dict[int, list] = {}                    # the anchor's pieces: place, text and number
        anchor, groups = None, 0

        def end_group() -> None:
            nonlocal groups
            groups += 1
            for piece, (place, text, n) in group.items():
                if n > 1:  # all of it recurs
                    spans.append((piece, 0, len(text)))
                if len(group) > 1:
                    chunk.append((groups, piece, place, text))
            group.clear()

        def finish() -> pa.RecordBatch:
            number, ids, at, texts = zip(*chunk) if chunk else ((), (), (), ())
            for piece, places in zip(ids, recurring_places(list(texts), np.array(number), np.array(at), length) if chunk else ()):
                if len(places):
                    gaps = np.flatnonzero(np.diff(places) > 1)
                    for first, last in zip(places[np.append(0, gaps + 1)], places[np.append(gaps, len(places) - 1)]):
                        spans.append((piece, int(first), int(last) + length))
            columns = list(zip(*spans)) or [[], [], []]
            spans.clear()
            chunk.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                               pa.array(columns[2], pa.int32())], ["piece", "begin", "stop"])

        for batch in batches:
            for now, piece, place, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if now != anchor:
                    end_group()
                    if len(chunk) >= CHUNK_PIECES:
                        yield finish()
                    anchor = now
                group.setdefault(piece, [place, text, 0])[2] += 1
        end_group()
        yield finish()

    spans = whole.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)
    if large.size:
        spans = spans.union(spans_by_hash(of_anchors(found, large, True), folder, length, shards))

    def store(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        shard = table.column("shard")[0].as_py()
        store_arrays(folder, f"spans-{shard}", keys=table.column("piece").to_numpy(),
                     begin=table.column("begin").to_numpy(), stop=table.column("stop").to_numpy())
        return pa.table({"shard": [shard]})

    stored = saved(spans.withColumn("shard", F.pmod("piece", F.lit(shards)))
                   .groupBy("shard").applyInArrow(store, "shard bigint"), "byte-spans")
    return ShardFiles(folder, "spans", shards, frozenset(r.shard for r in stored.collect()))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, folder: str | None = None,
                          limit: int = LARGE_ANCHOR) -> DataFrame:
    """(doc_id, kept as binary, n_bytes, n_removed, n_spans) for each row of ``docs`` (doc_id, text).

    ``folder`` must be one that all executors mount. No task compares more than ``limit`` pieces of one anchor.
    """
    folder = mounted_folder(docs.sparkSession, folder, "repeated-bytes")
    shards = shard_count(docs)

    def anchor_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start, n in slices(batch.column(0), SLICE):
            runs = anchored_runs(*text_bytes(batch.column(0).slice(start, n)), length, GRAM)
            yield runs.grams[np.unique(runs.anchor)]

    anchors = recurring(docs.select("text"), anchor_hashes, folder, "anchors", shards)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in slices(batch.column(0), SLICE):
                data, ends = text_bytes(batch.column(0).slice(start, n))
                begin, end, place, anchor, piece = pieces(data, anchored_runs(data, ends, length, GRAM), anchors, length)
                texts = [data[a:b + length].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)),
                                                  pa.array((place - begin).astype(np.int32)), pa.array(texts, pa.binary())],
                                                 ["anchor", "piece", "place", "text"])

    found = saved(docs.select("text").mapInArrow(cut_out, "anchor bigint, piece bigint, place int, text binary"), "byte-pieces")
    spans = find_repeats(found, folder, length, shards, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(1), SLICE):
                data, ends = text_bytes(batch.column(1).slice(first, n))
                begin, *_, piece = pieces(data, anchored_runs(data, ends, length, GRAM), anchors, length)
                piece = piece.view(np.int64)
                change = np.zeros(len(data) + 1, np.int32)
                for s in np.unique(piece % shards):
                    if s in spans.written:
                        keys, starts, stops = (spans.column(s, c) for c in ("keys", "begin", "stop"))
                        mine = piece % shards == s
                        low = np.searchsorted(keys, piece[mine])
                        count = np.searchsorted(keys, piece[mine], "right") - low
                        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                        np.add.at(change, np.repeat(begin[mine], count) + starts[row], 1)
                        np.add.at(change, np.repeat(begin[mine], count) + stops[row], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows, at = [], 0
                for end in ends.tolist():
                    mine = gone[at:end]
                    n_spans = int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum())
                    rows.append((data[at:end][~mine].tobytes(), len(mine), int(mine.sum()), n_spans))
                    at = end
                kept, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def substring_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated, in how many runs, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
