"""Aligning the tokens of two tokenizers over a corpus, in Arrow tables.

Both tokenizers cut the same bytes, so their tokens can be matched by where they end. A block
of texts becomes two tables of tokens: the lists of ids are flattened, their parent indices
name the text, and cumulative sums of the tokens' lengths give the place where each ends. A
full outer join on these places yields the stretches that lie between any two ends. Each such
stretch belongs to exactly one token of either tokenizer, so it is a link between two tokens
that overlap, and ends that both sides have cut the text into groups.

Both tokenizers start a token at a single space between words, so texts are cut there and every
distinct piece of a block is encoded and aligned once. How often two ids are linked is counted
per block, and Spark adds these counts up over the corpus. Every block then gets the totals of
its own pairs back, so no task holds a table of all pairs.

Defined results for odd rows: a text that is null or empty, or that either tokenizer can't
reproduce byte by byte, has no tokens; repeated rows count and are returned as often as they
occur; no documents give no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import read_table, saved
from caselens.llm.token_files import slices

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text in one block, where a longer text is alone, and pieces encoded in one text.
BLOCK_BYTES, JOINED_PIECES = 3 << 20, 5000
#: White space of any kind, in which a space isn't a single one between words.
BESIDE_SPACE = r"[\t-\r \x{85}\pZ]"
#: A pair of ids as one number: the second tokenizer's id, then the first's in so many bits.
ID_BITS = 32
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = ("block string, doc_ids array<{kind}>, figures array<array<bigint>>, groups_sha256 array<string>, doc_pieces array<int>, "
          "piece_links array<int>, pieces binary, links binary, pairs array<bigint>, n array<bigint>")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and that byte.

    Printable characters stand for themselves, all other bytes for the characters from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Encodes texts with a byte-level tokenizer (a) and a piece tokenizer with byte fallback (b)."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = pa.array(tokens, pa.binary())
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) and re.fullmatch("<0x..>", p)
                                 else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())

        # Otherwise a token could reach over the border between two pieces.
        self.starts_at_spaces = ("ByteLevel" in str(self.a.pre_tokenizer) and self.a.normalizer is None
                                 and not any("▁" in p.lstrip("▁") for p in pieces))

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Each text in pieces that follow a space: whole, if it has other than single spaces between words."""
        whole = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
        if not self.starts_at_spaces:
            return whole
        odd = pc.match_substring_regex(texts, f"^ | $| {BESIDE_SPACE}|{BESIDE_SPACE} |^{BESIDE_SPACE}").to_numpy(zero_copy_only=False)
        both = pa.concat_arrays([pc.split_pattern(texts, " "), whole])
        return both.take(pa.array(np.arange(len(texts)) + odd * len(texts)))

    def together(self, pieces: pa.Array) -> np.ndarray:
        """True for the pieces that can be encoded in one text, a space between them."""
        if not self.starts_at_spaces:
            return np.zeros(len(pieces), bool)
        return pc.invert(pc.match_substring_regex(pieces, f" |^{BESIDE_SPACE}|{BESIDE_SPACE}$|^$")).to_numpy(zero_copy_only=False)

    def encode(self, pieces: pa.Array, together: int) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Ids of each piece, led by a space, under both tokenizers, and whether these give the piece's bytes.

        The first ``together`` pieces are encoded in longer texts, which takes less time.
        """
        texts = pieces.to_pylist()
        spaced = [" " + " ".join(texts[i:min(i + JOINED_PIECES, together)]) for i in range(0, together, JOINED_PIECES)]
        spaced += [" " + t for t in texts[together:]]
        coded = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        flat = np.concatenate([np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in coded)])
        whole = pc.binary_join_element_wise(" ", pieces, "").cast(pa.binary())
        token_ends = np.cumsum(pc.binary_length(self.bytes_a).to_numpy()[flat])
        ends = np.searchsorted(token_ends, np.cumsum(pc.binary_length(whole).to_numpy()), "right")
        a = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat))
        b = as_lists(self.b.encode(texts, num_threads=1))
        same = pc.and_(pc.equal(joined(a, self.bytes_a), whole), pc.equal(joined(b, self.bytes_b), whole)).to_numpy(zero_copy_only=False)
        return only(a, same), only(b, same), same


def as_lists(ids: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The concatenated ``tokens`` of each list of ids."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(pc.list_flatten(ids))), b"")


def only(lists: pa.ListArray, kept: np.ndarray) -> pa.ListArray:
    """The lists, emptied where ``kept`` is false."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).filter(pa.array(np.repeat(kept, sizes)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(sizes * kept)]), pa.int32()), values)


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def token_table(ids: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """(text, end, name) per token. ``end`` counts the bytes up to the token's end, over all texts."""
    flat = pc.list_flatten(ids)
    return pa.table({f"text_{name}": pc.list_parent_indices(ids), name: flat,
                     "end": pc.cumulative_sum(pc.binary_length(tokens).take(flat).cast(pa.int64()))})


def overlaps(a: pa.ListArray, b: pa.ListArray, bytes_a: pa.Array, bytes_b: pa.Array) -> pa.Table:
    """(text, a, b, cut) for each link in order; ``cut`` bits tell whose token ends with it: 1 for a, 2 for b."""
    both = (token_table(a, bytes_a, "a").join(token_table(b, bytes_b, "b"), "end", join_type="full outer", use_threads=False)
            .sort_by("end").combine_chunks())
    cut = pc.add(pc.is_valid(both["a"]).cast(pa.int8()), pc.multiply(pc.is_valid(both["b"]).cast(pa.int8()), pa.scalar(2, pa.int8())))
    # A stretch belongs to the token that ends at or next after its own end. Both sides end with every text.
    return pa.table({"text": pc.coalesce(both["text_a"], both["text_b"]), "a": pc.fill_null_backward(both["a"]),
                     "b": pc.fill_null_backward(both["b"]), "cut": cut})


@lru_cache(maxsize=2)
def _numbers(size: int) -> pa.Array:
    """Every id as text with each of the characters that can follow it."""
    return pa.array([f"{i}{after}" for i in range(size) for after in (",", "|", ";", "")], pa.string())


def described_groups(links: pa.Table, rows: int) -> tuple[np.ndarray, pa.Array]:
    """Per text: its number of groups, and their ids, written as ``a1,a2|b1;a3|b2,b3``."""
    text, a, b, cut = (links.column(i).to_numpy() for i in range(4))
    ends_a, ends_b, ends = (cut & 1) > 0, cut >= 2, cut == 3
    group = np.cumsum(ends) - ends
    last_of_text = np.append(text[1:] != text[:-1], True) if len(text) else ends
    # A group's first ids come before its second ones.
    place_a = np.cumsum(ends_a) - 1 + np.append(0, np.cumsum(ends_b)[ends])[group]
    place_b = np.cumsum(ends_b) - 1 + np.cumsum(ends_a)[ends][group] if len(text) else place_a
    size = int(ends_a.sum() + ends_b.sum())
    code, owner = np.zeros(size, np.int64), np.zeros(size, np.int64)
    code[place_a[ends_a]] = 4 * a[ends_a] + ends[ends_a]
    code[place_b[ends_b]] = 4 * b[ends_b] + np.where(last_of_text, 3, np.where(ends, 2, 0))[ends_b]
    owner[place_a[ends_a]], owner[place_b[ends_b]] = text[ends_a], text[ends_b]
    offsets = np.searchsorted(owner, np.arange(rows + 1))
    numbers = _numbers(1 << max(1, int(max(a.max(initial=0), b.max(initial=0))).bit_length()))
    return (np.bincount(text[ends], minlength=rows),
            pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), numbers.take(pa.array(code))), ""))


def packed(numbers: np.ndarray) -> bytes:
    """The bytes of all numbers by their weight, which compresses better, by Zstandard."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of as many values as each of ``sizes`` says, in turn; ``values`` may have several columns."""
    upto = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def align_blocks(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per block of ``docs`` (doc_id, text): its documents' figures and pieces, the pieces' links, and the pairs' counts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def aligned(block: pa.RecordBatch) -> pa.RecordBatch:
        tokenizers = _tokenizers(definition, model)
        lists = tokenizers.pieces(pc.fill_null(block.column(1), ""))
        pieces = pc.dictionary_encode(pc.list_flatten(lists))
        together = tokenizers.together(pieces.dictionary)
        order = np.argsort(~together, kind="stable")
        which, n_pieces = np.argsort(order)[pieces.indices.to_numpy()], pc.list_value_length(lists).to_numpy().astype(np.int64)
        pieces = pieces.dictionary.take(pa.array(order))
        a, b, same = tokenizers.encode(pieces, int(together.sum()))
        same &= pc.greater(pc.binary_length(pieces), 0).to_numpy(zero_copy_only=False)
        a, b = only(a, same), only(b, same)

        # Documents with a piece that can't be reproduced have no pieces.
        whole = sums(~same[which], n_pieces) == 0
        which, n_pieces = which[np.repeat(whole, n_pieces)], n_pieces * whole
        links = overlaps(a, b, tokenizers.bytes_a, tokenizers.bytes_b)
        n_groups, groups = described_groups(links, len(same))
        n_links = np.bincount(links["text"].to_numpy(), minlength=len(same))
        figures = np.stack([pc.list_value_length(a).to_numpy(), pc.list_value_length(b).to_numpy(), n_groups, n_links], 1).astype(np.int64)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_pieces)), pa.int32()),
                                                        groups.take(pa.array(which))), ";")

        # A piece's links count as often as it occurs.
        uses = np.bincount(which, minlength=len(same))
        pair = pc.bit_wise_or(pc.shift_left(links["b"].cast(pa.int64()), ID_BITS), links["a"].cast(pa.int64()))
        counts = (pa.table({"pair": pair, "n": uses[links["text"].to_numpy()]}).group_by("pair", use_threads=False)
                  .aggregate([("n", "sum")]).sort_by("pair").combine_chunks())
        pairs = counts["pair"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(0)),
             pa.array([list(sums(figures[which], n_pieces).T)], pa.list_(pa.list_(pa.int64()))),
             pa.array([[hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts.to_pylist()]], pa.list_(pa.string())),
             pa.array([n_pieces.astype(np.int32)]), pa.array([n_links.astype(np.int32)]),
             pa.array([packed(which)], pa.binary()), pa.array([packed(np.searchsorted(pairs, pair.to_numpy()))], pa.binary()),
             pa.array([pairs], pa.list_(pa.int64())), pa.array([counts["n_sum"].to_numpy()], pa.list_(pa.int64()))],
            ["block", "doc_ids", "figures", "groups_sha256", "doc_pieces", "piece_links", "pieces", "links", "pairs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start, rows in slices(batch.column(1), BLOCK_BYTES):
                held.append(batch.slice(start, rows))
                if sum(part.column(1).nbytes for part in held) >= BLOCK_BYTES:
                    yield aligned(pa.concat_batches(held))
                    held.clear()
        if held:
            yield aligned(pa.concat_batches(held))

    return docs.select("doc_id", "text").mapInArrow(run, BLOCKS.format(kind=kind))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, count, best) over the corpus; best: no other first id is linked to the second id more often."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "n")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.n").alias("count")))
    counts = saved(counts, "id-pairs")
    second = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(second.alias("b")).agg(F.max("count").alias("most"))
    return counts.join(most, second == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs`` (doc_id, text).

    ``n_best`` counts the links whose pair is the second id's most frequent one in the corpus,
    ``count_sum`` adds up the pairs' corpus counts over all links.
    """
    with open(byte_tokenizer, encoding="utf-8") as text, open(piece_tokenizer, "rb") as data:
        blocks = saved(align_blocks(docs, text.read(), data.read()), "aligned-blocks")
    wanted = blocks.select(F.col("block").alias("of_block"), F.explode("pairs").alias("pair")).join(pair_counts(blocks), "pair")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def finish(block: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("pair")
        count_and_best = np.stack([totals["count"].to_numpy(), totals["best"].to_numpy()], 1).astype(np.int64)
        row = {c: block[c].combine_chunks().flatten() for c in ("doc_ids", "figures", "groups_sha256", "doc_pieces", "piece_links")}
        per_piece = sums(count_and_best[unpacked(block["links"][0].as_py())], row["piece_links"].to_numpy().astype(np.int64))
        per_text = sums(per_piece[unpacked(block["pieces"][0].as_py())], row["doc_pieces"].to_numpy().astype(np.int64))
        figures = row["figures"].flatten().to_numpy().reshape(len(FIGURES), -1)
        return pa.table({"doc_id": row["doc_ids"], **dict(zip(FIGURES, figures)), "n_best": per_text[:, 1],
                         "count_sum": per_text[:, 0], "groups_sha256": row["groups_sha256"]})

    return (blocks.drop("pairs", "n").groupBy("block").cogroup(wanted.groupBy("of_block"))
            .applyInArrow(finish, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "n_best bigint, count_sum bigint, groups_sha256 string"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document of ``documents``: how its byte-level tokens and its pieces line up.

    ``tokenizers`` is the folder of both tokenizers' files; default: the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, tables_dir, "documents"),
                           os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
