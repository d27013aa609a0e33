"""Quality scores from a generalised additive model with pairwise interactions."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import saved
from tidewater.llm.wordbytes import word_slices

CLASSES = {"letters": string.ascii_letters.encode() + bytes(range(128, 256)), "capitals": string.ascii_uppercase.encode(),
           "digits": string.digits.encode(), "marks": string.punctuation.encode(), "stops": b".!?",
           "markup": b"#*$%&|<>{}[]\\^~=_"}
FEATURES = (*CLASSES, "log_words", "word_bytes", "long_words", "short_words", "words_a_line", "equal_lines",
            "equal_neighbours", "equal_threes", "distinct_words", "commonest_word")
MAX_FITTED = 200_000
BINS, PAIR_BINS, PAIRS = 32, 8, 10
ROUNDS, RATE, LEAST_ROWS = 200, 0.1, 20


def text_features(column: pa.Array) -> np.ndarray:
    """Shares and averages over each whole text, one row per text; zeros for an empty one."""
    members = [np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in CLASSES.values()]
    out = [np.empty((0, len(FEATURES)))]
    for _, words in word_slices(column):
        counts, threes = words.counts(), words.ngrams(3)
        ends = np.cumsum(counts)
        for row, (a, b) in enumerate(zip((ends - counts).tolist(), ends.tolist())):
            if a == b:
                out.append(np.zeros((1, len(FEATURES))))
                continue
            data = words.data[words.offsets[row]:words.offsets[row + 1]]
            bytes_of = np.bincount(data, minlength=256)
            length, own = words.end[a:b] - words.start[a:b], words.hash[a:b]
            lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
            _, each = np.unique(own, return_counts=True)
            runs = threes[a:max(a, b - 2)]
            out.append(np.array([[
                *(bytes_of[m].sum() / len(data) for m in members), np.log1p(b - a), length.mean(), (length > 12).mean(),
                (length < 4).mean(), np.log1p((b - a) / len(lines)), 1 - len(set(lines)) / len(lines),
                (own[1:] == own[:-1]).sum() / (b - a), 1 - len(np.unique(runs)) / max(len(runs), 1) if len(runs) else 0.0,
                len(each) / (b - a), each.max() / (b - a)]]))
    return np.concatenate(out)


def _split(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins: the Newton step of its leaf for each bin."""
    g, h, n = gradient.cumsum(), weight.cumsum(), rows.cumsum()
    leaf = np.full(len(gradient), g[-1] / (h[-1] + 1.0))
    room = (n[:-1] >= LEAST_ROWS) & (n[-1] - n[:-1] >= LEAST_ROWS)
    if depth and room.any():
        gain = g[:-1] ** 2 / (h[:-1] + 1.0) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1.0)
        cut = int(np.argmax(np.where(room, gain, -np.inf))) + 1
        leaf[:cut] = _split(gradient[:cut], weight[:cut], rows[:cut], depth - 1)
        leaf[cut:] = _split(gradient[cut:], weight[cut:], rows[cut:], depth - 1)
    return leaf


def _split_pair(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two features: its cells' Newton steps, and its gain."""
    corner = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, h, best, tree = corner(gradient), corner(weight), -1.0, np.zeros(gradient.shape)
    for i, j in itertools.product(range(1, gradient.shape[0]), range(1, gradient.shape[1])):
        parts = [np.array([x[i, j], x[i, -1] - x[i, j], x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j]])
                 for x in (g, h)]
        if (gain := float((parts[0] ** 2 / (parts[1] + 1.0)).sum())) > best:
            step, best = parts[0] / (parts[1] + 1.0), gain
            tree[:i, :j], tree[:i, j:], tree[i:, :j], tree[i:, j:] = step
    return tree, best


class AdditiveModel:
    """Lookup tables over binned features and pairs of features; a score is a sum of lookups."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Boost shallow trees in turn: one feature after the other, round after round, then the best pairs."""
        grid = np.linspace(0, 1, BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(c, grid)) if len(c) else np.empty(0) for c in x.T]
        share = (y.sum() + 1.0) / (len(y) + 2.0)
        self.start = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not 0 < y.sum() < len(y):
            return
        bins, total = self._bins(x), np.full(len(y), self.start)
        rows = [np.bincount(b, minlength=len(t)) for b, t in zip(bins, self.tables)]
        for _ in range(ROUNDS):
            for b, table, n in zip(bins, self.tables, rows):
                chance = 1 / (1 + np.exp(-total))
                step = RATE * _split(np.bincount(b, y - chance, len(table)), np.bincount(b, chance * (1 - chance), len(table)), n, 2)
                table += step
                total += step[b]

        coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]

        def tree(i: int, j: int) -> tuple[np.ndarray, float]:
            chance, cell = 1 / (1 + np.exp(-total)), coarse[i] * PAIR_BINS + coarse[j]
            sums = [np.bincount(cell, v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in (y - chance, chance * (1 - chance))]
            return _split_pair(*sums)

        gains = {(i, j): tree(i, j)[1] for i, j in itertools.combinations(range(len(bins)), 2)}
        self.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in sorted(gains, key=gains.get)[-PAIRS:]}
        for _ in range(ROUNDS // 4):
            for (i, j), table in self.pairs.items():
                step = RATE * tree(i, j)[0]
                table += step
                total += step[coarse[i], coarse[j]]

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, x.T)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        bins = self._bins(x)
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins))
        coarse = [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]
        for (i, j), table in self.pairs.items():
            total = total + table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch["_text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "features"])


def _predict(model: Broadcast) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.predict(x))], ["doc_id", "score"])
    return predict


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, most_fitted: int = MAX_FITTED) -> DataFrame:
    """The chance that each document is of good quality: ``doc_id, score``.

    Features are shares and averages over the whole text alone, measured once for
    all documents.  The model learns from labelled documents for which
    ``training`` (a condition on ``doc_id``) holds: all of them, or the
    ``most_fitted`` with the least hash of their id, which bounds the driver's
    work.  A document labelled both ways counts as good.  NULL text is an empty
    one and gets a score too; without labels of both kinds every score is equal.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = saved(docs.select("doc_id", F.col("text").alias("_text"))
                     .mapInArrow(_measure, f"doc_id {id_type}, features array<double>"), "quality-features")
    known = (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("quality").alias("quality")))
    fitted = (measured.where(training).join(known, F.col("doc_id") == F.col("_id"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(most_fitted).select("features", "quality").toPandas())
    x = np.array(fitted["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel(x, fitted["quality"].to_numpy(float)))
    return measured.mapInArrow(_predict(model), f"doc_id {id_type}, score double")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``; a third of the ids, by hash, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return score_quality(docs, labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
