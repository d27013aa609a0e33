"""Rank documents for each item of a query set by the item's terms, without an index of the documents.

One automaton finds the terms of all items in a single pass over every text.  It knows
each term between two blanks, and texts are scanned with a blank for every character
that no term holds, so it never stops inside a longer term.  The counts then meet the
items that the terms belong to, and each task keeps its best documents per item.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.decontamination import benchmark_blocks
from tidewater.llm.rows import saved
from tidewater.operators.ranking import top_k_per_group

TOP = 10
BLOCK_CHARS = 2 << 20
PAIRS_AT_ONCE = 2_000_000
#: ASCII letters become lower case, other ASCII characters than digits a blank; UTF-8 bytes above stay.
BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or re.match("[a-z0-9]", chr(c)) else 32 for c in range(256))


def spaced(text: str | None) -> bytes:
    """The text's terms in UTF-8 with blanks around each."""
    return b" %b " % (text or "").encode().translate(BYTES)


def _term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document its number of terms ``n``, the places in ``terms`` of those it holds, and how often."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.decode()} ", i)
    if terms:
        automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.iter if terms else lambda text: ()
        for batch in batches:
            texts = [spaced(t.as_py()) for t in batch["text"]]
            found = [Counter(i for _, i in find(t.decode())) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])
    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, n bigint, terms array<int>, tf array<bigint>")


class Items:
    """For each term the items that hold it and how often, terms one after another."""

    def __init__(self, texts: list[str]):
        held = [Counter(spaced(t).split()) for t in texts]
        self.terms = sorted({term for c in held for term in c})
        place = {term: i for i, term in enumerate(self.terms)}
        pairs = np.array(sorted((place[term], i, n) for i, c in enumerate(held) for term, n in c.items()), np.int64).reshape(-1, 3)
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))
        self.item, self.repeats, self.count = pairs[:, 1], pairs[:, 2], len(texts)

    def scores(self, doc: np.ndarray, term: np.ndarray, score: np.ndarray, docs: int) -> np.ndarray:
        """Scores by document and item, from the score of each term in each document."""
        sizes = self.first[term + 1] - self.first[term]
        pair = np.arange(sizes.sum()) + np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros(docs * self.count, np.int64)
        np.add.at(out, np.repeat(doc, sizes) * self.count + self.item[pair], np.repeat(score, sizes) * self.repeats[pair])
        return out.reshape(docs, self.count)


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k best rows ``item, doc_id, score`` of each item, equal scores by document."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    begins = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - begins < k]


def _best_per_task(counts: DataFrame, items: Items, weights: np.ndarray, docs: int, length: int, k: int) -> DataFrame:
    """Each task's k best documents per item, ``item, doc_id, score``, with scores above 0."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(items.item), items.count))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty((0, 3), np.int64), np.ones(items.count, np.int64)
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                sizes = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
                term, tf = (part[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "tf"))
                m = 25 + 75 * part["n"].to_numpy() * docs // length
                doc = np.repeat(np.arange(len(part)), sizes)
                scores = items.scores(doc, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc])), len(part))
                row, item = np.nonzero(scores >= least)
                best = _best(np.vstack([best, np.stack([item, part["doc_id"].to_numpy()[row], scores[row, item]], 1)]), k)
                full, n = np.unique(best[:, 0], return_counts=True)
                last = np.cumsum(n) - 1
                least[full[n == k]] = best[last[n == k], 2]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], ["item", "doc_id", "score"])
    return counts.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each item's k best documents: ``item_id, rank, doc_id, score``.

    A term is a run of letters, digits and non-ASCII characters, ASCII letters in lower
    case.  A rare term weighs more, its repeats in a document add less and less, and
    long documents need more of them.  Scores are whole numbers and equal ones rank by
    ``doc_id``.  NULL and empty texts have no terms; documents without ``doc_id`` are left out.
    Items equal in id and text count once; different texts with one id are ranked each.

    Every block of ``block_chars`` of item text costs one pass over the documents.  What
    is broadcast, and the weights that pass through the driver, grow with a block only.
    """
    docs = docs.where("doc_id is not null")
    kind = items.schema["item_id"].dataType
    out = []
    for number, block in enumerate(benchmark_blocks(items.select("item_id", "text").distinct(), block_chars)):
        known = Items([text for _, text in block])
        counts = saved(_term_counts(docs, known.terms), f"term-counts-{number}")
        total, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        weights = np.zeros(len(known.terms), np.int64)
        for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
        held = counts.where(F.size("terms") > 0)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "item bigint, item_id string")
        top = top_k_per_group(_best_per_task(held, known, weights, total, length or 1, k), ["item"],
                              [F.col("score").desc(), F.col("doc_id")], k)
        out.append(top.join(names, "item").select(F.col("item_id").cast(kind).alias("item_id"), "rank",
                                                  F.col("doc_id").cast(LongType()).alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, out)
