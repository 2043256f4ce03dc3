"""Token ids of a corpus in compressed files, by a static range asymmetric numeral system.

Texts are tokenized once; the counts of all their ids make one frequency table, which every
block shares. Files hold the documents in ascending doc_id order, and each file is a row of
blocks that can be decoded alone. In a block, ``LANES`` coders take turns, so encoding and
decoding work on whole arrays. Every ``SEGMENT_ROUNDS`` rounds the coders' states and
position are kept with a checksum of the ids that follow, so that a reader can start there
and segments can be decoded in parallel.

Files are Parquet: ``blocks`` has one row per block with its coded payload and the ids and
lengths of its documents; ``frequencies`` is the shared table. Spark's writer makes them
complete or absent, so a lost executor leaves no half-written block.

Defined results for odd rows: a null or empty text has only the end id; repeated rows are
stored as often as they occur, in any order among themselves; no documents give no blocks.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved
from caselens.session import run_folder

TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: Frequencies sum to 2 ** SCALE. States lie between 2 ** 31 and 2 ** 63 and give off 32 bits at a time.
SCALE = 20
LANES, SEGMENT_ROUNDS = 1024, 256
BLOCK_TOKENS, FILE_TOKENS = 1 << 20, 1 << 24
#: Text tokenized at once, and pieces of text whose ids a worker remembers.
SLICE_BYTES, KNOWN_PIECES = 8 << 20, 600_000
#: Letters that normalisation leaves alone, save for the lower-casing of A to Z.
PLAIN_LETTERS = string.ascii_letters + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LOW, FULL = np.uint64(1 << 31), np.uint64(32)


class PieceEncoder:
    """Encodes texts, in pieces if the tokenizer lower-cases, drops white space and splits letters from punctuation.

    For such a tokenizer a text's ids are those of its pieces between white space, one after
    the other, so each distinct piece goes through the tokenizer once and is remembered. All
    other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        parts = json.loads(definition)
        kinds = [[step["type"] for step in (parts.get(k) or {}).get(f"{k}s".replace("_t", "t"), [])] for k in ("normalizer", "pre_tokenizer")]
        self.in_pieces = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and parts["pre_tokenizer"]["pretokenizers"][0]["invert"]
        self.plain = re.compile(f"[{PLAIN_LETTERS}]+").fullmatch
        self.as_bytes = {ord(c): split(c.lower())[0][0] for c in PLAIN_LETTERS} if self.in_pieces else {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = pieces
        other = []
        for piece in new:  # a word of plain letters is one piece for the model, too
            if self.plain(piece):
                ids = [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.as_bytes))]
                self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                other.append(piece)
        for start in range(0, len(other), 10_000):
            part = other[start:start + 10_000]
            for piece, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = np.array(coded.ids, "<u4").tobytes()
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and how many each text has."""
        if not self.in_pieces:
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, "<u4"), *(np.array(ids, "<u4") for ids in coded)]), np.array([len(ids) for ids in coded], np.int64)
        # A full stop or comma after a plain letter starts a new token, so it can be a piece of its own.
        apart = pc.replace_substring_regex(texts, f"([{PLAIN_LETTERS}])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(apart)
        pieces = pc.dictionary_encode(lists.flatten())
        coded = self._ids(pieces.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(coded), "<u4")
        sizes = np.array([len(c) // 4 for c in coded], np.int64)
        which = pieces.indices.to_numpy()
        n = sizes[which]
        ends = np.concatenate([[0], np.cumsum(n)])
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = flat[np.repeat(shift, n) + np.arange(ends[-1])]
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return ids, np.diff(bounds)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows that hold some ``size`` bytes or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop - start
        start = stop


def tokenized(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, n_tokens, ids) per row of ``docs`` (doc_id, text); ids are packed by Zstandard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(definition), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for start, n in slices(batch.column(1)):
                part = batch.slice(start, n)
                ids, counts = encoder.encode(pc.fill_null(part.column(1), ""))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                ends += np.arange(1, n + 1)
                packed = [packer.compress(x.tobytes()) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts + 1, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary")


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids), "<u4")


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n) over all documents; each task sends one row per id that it has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                n = np.bincount(unpacked(ids))
                total = np.pad(total, (0, max(0, len(n) - len(total))))
                total[:len(n)] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that sum to 2 ** SCALE, none of a seen id being 0."""
    seen = counts > 0
    if seen.sum() > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different ids")
    spare = (1 << SCALE) - int(seen.sum())
    frequency = seen + np.floor(counts * (spare / max(1, counts.sum()))).astype(np.int64)
    frequency[np.argmax(counts)] += (1 << SCALE) - frequency.sum()
    return frequency


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)

    def encode(self, ids: np.ndarray) -> bytes:
        """Header (number of ids, number of segments), then per segment states, words and checksum."""
        size = LANES * SEGMENT_ROUNDS
        state = np.full(LANES, LOW)
        segments = []
        for start in range(0, len(ids), size)[::-1]:
            part, words = ids[start:start + size], []
            for at in range(0, len(part), LANES)[::-1]:
                now = part[at:at + LANES]
                x, f = state[:len(now)], self.frequency[now]
                over = x >= f << np.uint64(63 - SCALE)
                words.append(x[over].astype(np.uint32))
                x[over] >>= FULL
                whole = x // f
                x += whole * (np.uint64(1 << SCALE) - f) + self.below[now]
            data = np.concatenate(words[::-1]).astype("<u4").tobytes()
            segments.append(struct.pack("<II", len(data), zlib.crc32(part.astype("<u4").tobytes()))
                            + state.astype("<u8").tobytes() + data)
        return struct.pack("<QI", len(ids), len(segments)) + b"".join(segments[::-1])

    def decode(self, payload: bytes) -> np.ndarray:
        """All ids of a block; raises ValueError if a segment's checksum differs."""
        total, n = struct.unpack_from("<QI", payload)
        size, at, parts = LANES * SEGMENT_ROUNDS, 12, []
        for k in range(n):
            parts.append(self.decode_segment(payload, at, min(size, total - k * size)))
            at += 8 + 8 * LANES + struct.unpack_from("<I", payload, at)[0]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def decode_segment(self, payload: bytes, at: int, count: int) -> np.ndarray:
        """The ``count`` ids of the segment that starts at byte ``at``, whatever comes before it."""
        length, checksum = struct.unpack_from("<II", payload, at)
        state = np.frombuffer(payload, "<u8", LANES, at + 8).astype(np.uint64)
        words = np.frombuffer(payload, "<u4", length // 4, at + 8 + 8 * LANES)
        ids, used, mask = np.empty(count, np.uint32), 0, np.uint64((1 << SCALE) - 1)
        for start in range(0, count, LANES):
            x = state[:min(LANES, count - start)]
            slot = x & mask
            now = self.symbol[slot]
            ids[start:start + len(x)] = now
            x[:] = self.frequency[now] * (x >> np.uint64(SCALE)) + slot - self.below[now]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << FULL) | words[used:used + len(low)]
            used += len(low)
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a segment of token ids is damaged")
        return ids


BLOCKS = ("file int, block int, first bigint, n_tokens bigint, doc_ids array<{kind}>, "
          "doc_tokens array<bigint>, payload binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) and write ``blocks`` and ``frequencies`` under ``folder``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    tokens = saved(tokenized(docs, definition, end_id), "token-ids")
    counts = saved(id_counts(tokens), "token-counts")
    table = counts.toPandas()  # one row per id of the vocabulary
    by_id = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    by_id[table["id"].to_numpy(np.int64)] = table["n"]
    frequency = scaled_frequencies(by_id)
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"id": np.arange(len(frequency)), "frequency": frequency})).coalesce(1).write.parquet(
        f"{folder}/frequencies")

    kind = docs.schema["doc_id"].dataType.simpleString()
    files = max(1, -(-int(by_id.sum()) // FILE_TOKENS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, file, block, first = Coder(frequency), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "file": pa.array([file], pa.int32()), "block": pa.array([block], pa.int32()),
                "first": pa.array([first], pa.int64()), "n_tokens": pa.array([held], pa.int64()),
                "doc_ids": pa.array([doc_ids]), "doc_tokens": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                "payload": pa.array([coder.encode(np.concatenate(parts))], pa.binary())})

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(unpacked(ids))
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    yield flush()
                    block, first, doc_ids, parts, held = block + 1, first + held, [], [], 0
        if doc_ids:
            yield flush()

    (tokens.select("doc_id", "ids").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS.format(kind=kind)).write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all blocks: (doc_id, start, n_tokens, ids_crc32, file), one row per document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toPandas()
    frequency = table.sort_values("id")["frequency"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequency)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = coder.decode(batch.column("payload")[i].as_py())
                counts = batch.column("doc_tokens")[i].values.to_numpy()
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(x.tobytes()) for x in np.split(ids.astype("<u4"), ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(batch.column("first")[i].as_py() + ends - counts),
                     pa.array(counts), pa.array(crcs, pa.int64()), pa.array([batch.column("file")[i].as_py()] * len(ends), pa.int32())],
                    ["doc_id", "in_file", "n_tokens", "ids_crc32", "file"])

    docs = blocks.select("file", "first", "doc_ids", "doc_tokens", "payload").mapInArrow(
        run, f"doc_id {kind}, in_file bigint, n_tokens bigint, ids_crc32 bigint, file int")
    # One row per file: its place among all ids.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
               .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return docs.join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32", "file")


def tokenizer_path(folder: str | None = None) -> str:
    """The default tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to a new folder and describe them as read back."""
    folder = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer_path())
    return read_token_files(docs.sparkSession, folder)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: where its ids start in the token files, their number and checksum."""
    return stored_tokens(read_table(spark, tables_dir, "documents"))
