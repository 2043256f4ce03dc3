"""Quality rules for texts: fixed limits first, then gradient-boosted trees over statistics of the text.

Every text is reduced to a few counts (words, symbols, repeated lines, repeated passages and
so on). Texts with too few words, or mostly made of repeated passages, fail at once. All
others are judged by boosted decision trees that learn from labels what good texts look like.
For the features in ``WORSE_IF_HIGHER`` the trees are constrained: a higher value never raises a
text's chance, whatever the labelled sample says. The trees are kept as flat arrays of nodes,
so that a batch of texts moves down all trees at once.

Trees are fitted on the driver to the statistics of at most some ``TRAIN_ROWS`` labelled texts,
half of them good and half bad where there are as many. Texts themselves are read, whole, in Spark tasks.

Defined results for odd rows: a null or wordless text has no words and fails; labels without a
text or with a null grade aren't used; repeated rows each count and get their row; without
labels of both kinds, every text that keeps the fixed limits is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from caselens.llm.common import labelled_sample, read_table
from caselens.llm.repeated_bytes import text_bytes
from caselens.llm.repeated_phrases import word_hashes
from caselens.llm.repeats import covered, mixed, run_hashes
from caselens.llm.token_files import slices

#: Labelled texts used to fit.
TRAIN_ROWS = 20_000
#: Fewest words of a text that passes, and the largest percentage of its words in repeated windows of WINDOW words.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["words", "word length", "symbols", "repeated lines", "repeated words", "capitals", "digits", "punctuation",
            "exclamation marks", "distinct words", "words a line", "accents"]
WORSE_IF_HIGHER = ["symbols", "repeated lines", "repeated words"]
TREES, DEPTH, BINS, RATE, RIDGE, LEAST_GAIN = 80, 4, 64, 0.2, 1.0, 1e-3
#: Least chance of being good at which a text is kept.
CUT = 0.5
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOLS, CAPITALS, DIGITS = _of("#*$%&|<>"), _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _of("0123456789")
PUNCTUATION, EXCLAMATION = _of(".,;:!?"), _of("!")


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the counts named in ``COUNTS``, and the values of ``FEATURES``."""
    rows = len(texts)
    data, ends = text_bytes(texts)
    starts = np.append(0, ends[:-1])

    def count(what: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(what))
        return upto[ends] - upto[starts]

    hashes, word_ends = word_hashes(texts)
    n_words = np.diff(word_ends, prepend=0)
    text = np.repeat(np.arange(rows), n_words)
    repeated = np.zeros(rows, np.int64)
    if len(hashes) >= WINDOW:
        place = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:])
        windows = mixed(run_hashes(hashes, WINDOW)[place], text[place].astype(np.uint64))
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        gone = covered(place[times[which] > 1], WINDOW, len(hashes))
        repeated = np.bincount(text[gone], minlength=rows)

    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pc.dictionary_encode(lists.flatten())
    worded = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes, of_text = lines.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    real = worded[codes] if len(codes) else np.zeros(0, bool)
    n_lines = np.bincount(of_text[real], minlength=rows)
    different = np.unique(of_text[real].astype(np.int64) * len(worded) + codes[real]) // max(1, len(worded))
    doubled = n_lines - np.bincount(different, minlength=rows)

    first_uses = np.unique(mixed(hashes, text.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(text[first_uses], minlength=rows)
    chars = count(((data & 0xC0) != 0x80) & ~WHITE[data])
    counts = np.stack([n_words, chars, count(SYMBOLS[data]), doubled, repeated], 1).astype(np.int64)
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / some_words, counts[:, 2] / some_words, doubled / np.maximum(n_lines, 1),
        repeated / some_words, count(CAPITALS[data]) / some_chars, count(DIGITS[data]) / some_chars,
        count(PUNCTUATION[data]) / some_words, count(EXCLAMATION[data]) / some_words, distinct / some_words,
        np.log1p(n_words / np.maximum(n_lines, 1)), count(data >= 0xC0) / some_chars], 1)
    return counts, features


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """True for texts with too few words or too many repeated ones."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


@dataclass
class Trees:
    """All nodes of all trees. A leaf has feature -1 and is its own child; ``roots`` are the trees' first nodes."""
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    start: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The chance of being good for each row of features."""
        node = np.tile(self.roots, (len(rows), 1))
        which = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = np.where(rows[which, self.feature[node]] > self.cut[node], self.above[node], self.below[node])
        return 1 / (1 + np.exp(-self.start - self.value[node].sum(axis=1)))


def fit_trees(rows: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = TREES) -> Trees:
    """Fit boosted trees to rows of features and whether each is good.

    ``directions`` has for each feature -1 if the chance may never rise with it, 1 if it may
    never fall, and 0 if it is free. Splits that break this are refused, and the leaves on
    either side of a constrained split stay on their side of its middle.
    """
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    nodes: list[list[float]] = []  # feature, cut, below, above, value
    roots, score = [], np.full(len(rows), start)

    def best_split(of: np.ndarray, pull: np.ndarray, load: np.ndarray, low: float, high: float):
        """Gain, feature, bin, and both sides' values of the best split of the rows ``of``."""
        best, all_pull, all_load = (LEAST_GAIN,), pull[of].sum(), load[of].sum()
        whole = all_pull ** 2 / (all_load + RIDGE)
        for f, (bins, e) in enumerate(zip(binned, edges)):
            if not len(e):
                continue
            left_pull, left_load = (np.bincount(bins[of], x[of], len(e) + 1).cumsum()[:-1] for x in (pull, load))
            right_pull, right_load = all_pull - left_pull, all_load - left_load
            left = np.clip(left_pull / (left_load + RIDGE), low, high)
            right = np.clip(right_pull / (right_load + RIDGE), low, high)
            gain = left_pull ** 2 / (left_load + RIDGE) + right_pull ** 2 / (right_load + RIDGE) - whole
            gain[(left_load < 1e-3) | (right_load < 1e-3) | (directions[f] * (right - left) < 0)] = 0
            b = int(np.argmax(gain))
            if gain[b] > best[0]:
                best = (gain[b], f, b, left[b], right[b])
        return best

    def grow(of: np.ndarray, pull: np.ndarray, load: np.ndarray, depth: int, low: float, high: float) -> int:
        me = len(nodes)
        value = float(np.clip(pull[of].sum() / (load[of].sum() + RIDGE), low, high))
        nodes.append([-1, 0.0, me, me, RATE * value])
        split = best_split(of, pull, load, low, high) if depth < DEPTH else (0,)
        if len(split) == 1:
            score[of] += RATE * value
            return me
        _, f, b, left, right = split
        middle, direction = (left + right) / 2, directions[f]
        inside = binned[f][of] <= b
        below = grow(of[inside], pull, load, depth + 1, *((low, middle) if direction > 0 else (middle, high) if direction < 0 else (low, high)))
        above = grow(of[~inside], pull, load, depth + 1, *((middle, high) if direction > 0 else (low, middle) if direction < 0 else (low, high)))
        nodes[me] = [f, float(edges[f][b]), below, above, 0.0]
        return me

    for _ in range(trees if 0 < good.mean() < 1 else 0):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(rows)), good - chance, chance * (1 - chance), 0, -np.inf, np.inf))
    feature, cut, below, above, value = np.array(nodes or np.zeros((0, 5))).reshape(-1, 5).T
    return Trees(np.array(roots, np.int64), feature.astype(np.int64), cut, below.astype(np.int64), above.astype(np.int64), value, start)


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Trees | None:
    """Fit to the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers; None without both kinds."""
    examples = docs.select("doc_id", "text").where("text is not null").join(labelled_sample(labels, "quality", train_rows), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(0)):
                part = batch.slice(first, n)
                counts, features = text_statistics(part.column(0))
                passed = ~fails_limits(counts)
                yield pa.RecordBatch.from_arrays([pa.array(list(features[passed]), pa.list_(pa.float64())),
                                                  part.column(1).filter(pa.array(passed))], ["features", "quality"])

    table = examples.select("text", "quality").mapInArrow(run, "features array<double>, quality int").toArrow()
    good = table.column("quality").to_numpy() > 0
    if good.all() or not good.any():
        return None
    rows = np.array(table.column("features").to_pylist())
    order = np.lexsort((good, *rows.T))  # the same trees, however the rows arrive
    return fit_trees(rows[order], good[order], np.array([-1 if f in WORSE_IF_HIGHER else 0 for f in FEATURES]))


def judge_quality(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """(doc_id, the counts, base_failed, chance, kept) for each row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(1)):
                part = batch.slice(first, n)
                counts, features = text_statistics(part.column(1))
                failed = fails_limits(counts)
                chance = trees.chance(features) if trees else np.ones(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(chance), pa.array(~failed & (chance >= CUT))],
                    ["doc_id", *COUNTS, "base_failed", "chance", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, chance double, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its counts, whether it fails the fixed limits, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    trees = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, trees).select("doc_id", *COUNTS, "base_failed", "kept", "chance")
