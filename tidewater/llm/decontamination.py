"""Find and remove passages of evaluation sets in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.rows import saved
from tidewater.llm.wordbytes import ALPHANUMERIC, Words, word_slices

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
WINDOW = 13
BLOCK_CHARS = 512 << 10
BLOCKS_AT_ONCE = 4
HITS, ITEMS, COUNT = "_hits", "_items", "_n_words"


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str]]]:
    """Items as ``(item_id, text)``, in blocks of at most ``block_chars`` of text (or one item).

    Items stream through the driver one partition at a time, so a benchmark of
    any size works: each block is broadcast on its own.  There is always one block.
    """
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where(
            "text is not null").toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_windows(items: list[tuple[str, str]], width: int = WINDOW) -> dict[int, tuple[np.ndarray, dict]]:
    """Per window length: the sorted hashes, and for each hash the windows' words and item ids."""
    found: dict[int, dict[int, dict[bytes, set]]] = {}
    for first, words in word_slices(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC):
        counts = words.counts()
        begins = np.cumsum(counts) - counts
        for row, (n, begin) in enumerate(zip(counts.tolist(), begins.tolist())):
            length = min(n, width)
            if length:
                hashes = words.ngrams(length)[begin:begin + n - length + 1]
                for i, value in enumerate(hashes.tolist(), begin):
                    owners = found.setdefault(length, {}).setdefault(value, {}).setdefault(words.text(i, length), set())
                    owners.update({items[first + row][0]} - {None})
    return {n: (np.array(sorted(by), np.uint64), by) for n, by in found.items()}


def find_windows(words: Words, windows: dict) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie in a benchmark window, and the ids of the items found in each row."""
    change = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(words.rows)]
    for length, (known, by) in windows.items():
        hashes = words.ngrams(length)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        for i in np.flatnonzero((known[place] == hashes) & words.whole(length)).tolist():
            owners = by[int(hashes[i])].get(words.text(i, length))
            if owners is not None:
                change[i] += 1
                change[i + length] -= 1
                items[words.row[i]] |= owners
    return np.cumsum(change[:-1]) > 0, items


def _marker(shared: Broadcast, text: str):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items = batch[HITS].to_pylist(), batch[ITEMS].to_pylist()
            counts = [np.empty(0, np.int64)]
            for first, words in word_slices(batch[text], ALPHANUMERIC):
                hit, found = find_windows(words, shared.value)
                counts.append(words.counts())
                begins = np.cumsum(counts[-1]) - counts[-1]
                for row in np.unique(words.row[hit]).tolist():
                    own = np.flatnonzero(hit[begins[row]:begins[row] + counts[-1][row]])
                    hits[first + row] = sorted({*hits[first + row], *own.tolist()})
                    items[first + row] = sorted({*items[first + row], *found[row]})
            new = {COUNT: pa.array(np.concatenate(counts), pa.int64()), HITS: pa.array(hits, pa.list_(pa.int32())),
                   ITEMS: pa.array(items, pa.list_(pa.string()))}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names)
    return mark


def marked(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW,
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the words that also stand in a benchmark item.

    Lower-cased words of letters, digits and non-ASCII characters count.  Every
    run of ``width`` words of an item is a window; a shorter item is one window.
    Hash hits are verified against the words.  Adds ``_n_words``, ``_hits`` (the
    hit words' places among the text's words) and ``_items`` (sorted item ids).

    Whole texts are scanned in place; nothing is shuffled.  Each benchmark block
    is a step of the same pass, and after a few steps the rows are written so that
    a large benchmark needs no more memory than a small one.  NULL texts have no
    words; items without text are skipped; those without id mark words only.
    """
    out = docs.select("*", F.lit(0).cast("bigint").alias(COUNT), F.array().cast("array<int>").alias(HITS),
                      F.array().cast("array<string>").alias(ITEMS))
    for step, block in enumerate(benchmark_blocks(benchmark, block_chars), 1):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows(block, width))
        out = out.mapInArrow(_marker(shared, text), out.schema)
        if step % BLOCKS_AT_ONCE == 0:
            out = saved(out, "benchmark-hits")
    return out


def contaminated() -> Column:
    """At least a twentieth of the document's words stand in benchmark windows."""
    return (F.size(HITS) > 0) & (20 * F.size(HITS) >= F.col(COUNT))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document."""
    return marked(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", F.col(COUNT).alias("n_words"), F.size(HITS).cast("bigint").alias("n_hit"),
        F.size(ITEMS).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", ITEMS), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))


@F.pandas_udf(StringType())
def _without_words(text: pd.Series, hits: pd.Series) -> pd.Series:
    def cut(body: str | None, drop: np.ndarray) -> str | None:
        if body is None or not len(drop):
            return body
        gone, kept, at = set(drop.tolist()), [], 0
        for i, word in enumerate(WORD.finditer(body)):
            if i in gone:
                kept.append(body[at:word.start()])
                at = word.end()
        return "".join([*kept, body[at:]])
    return pd.Series([cut(a, b) for a, b in zip(text, hits)])


def clean_documents(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="documents"`` drops contaminated documents and leaves the others
    alone; ``remove="spans"`` keeps every document and cuts the hit words out.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    found = marked(docs, benchmark)
    if remove == "documents":
        return found.where(~contaminated()).drop(COUNT, HITS, ITEMS)
    return found.withColumn("text", _without_words("text", HITS)).drop(COUNT, HITS, ITEMS)
