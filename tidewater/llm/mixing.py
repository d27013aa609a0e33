"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved, word_count

MAX_COPIES = 3
BLOCK_ROWS = 10_000
#: A document's class is the binary logarithm of its words, so their number has a bound.
CLASSES = 40
SLACK = 0.01


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0),
                   most: float = MAX_COPIES) -> DataFrame:
    """Share out the words of all sources by weight, none above ``most`` times its own.

    ``sizes`` has a row per source: ``source, source_size, n_docs``.  Sources in
    code point order, NULL last, take the weights in turn.  What a full source
    cannot take goes to the others by weight: in order of ``limit / weight``,
    sources are full until the remaining words per remaining weight fit.
    Adds ``target``.  The windows see one row per source, never documents.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (ranked.withColumn("_w", turns[(F.col("_rank") - 1) % len(weights)])
              .withColumn("_limit", F.col("source_size") * float(most)))
    order = Window.orderBy(F.col("_limit") / F.col("_w"), "_rank")
    whole, rest = Window.partitionBy(), order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) \
        / F.sum("_w").over(rest)
    levelled = ranked.withColumn("_level", level)
    fits = F.col("_limit") >= F.col("_w") * F.col("_level")
    first = F.min(F.when(fits, F.struct(F.col("_limit") / F.col("_w"), "_rank", "_level"))).over(whole)
    return (levelled.withColumn("_first", first["_level"])
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_w") * F.col("_first")), "_limit"))
            .drop("_rank", "_w", "_limit", "_level", "_first"))


def _sources(batch: pd.DataFrame, tilts: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each source's words per class, its rates per class, and the logarithm of its own factor.

    Given the classes' tilts, one factor per source meets its target: with the
    classes in falling order of tilt, some first ones are full at ``most`` and the
    factor fills up the rest.
    """
    words = np.zeros((len(batch), CLASSES))
    for row, classes, held in zip(words, batch["classes"], batch["words"]):
        row[np.asarray(classes, int)] = held
    target = batch["target"].to_numpy(float)[:, None]
    order = np.argsort(-tilts, kind="stable")
    high, pull = words[:, order], np.exp(tilts[order])
    left = target - most * (np.cumsum(high, axis=1) - high)
    rest = np.cumsum((high * pull)[:, ::-1], axis=1)[:, ::-1]
    fits = (rest > 0) & (left * pull <= most * rest * (1 + 1e-12))
    first = np.argmax(fits, axis=1)[:, None]
    own = np.take_along_axis(left, first, 1) / np.where(fits.any(axis=1, keepdims=True), np.take_along_axis(rest, first, 1), 1)
    own = np.log(np.where(fits.any(axis=1, keepdims=True), own, most / np.exp(tilts.min())))
    return words, np.minimum(most, np.exp(own + tilts)), own


def _derivatives(tilts: np.ndarray, most: float, aims: np.ndarray):
    """Sum up the words given to each class and the dual's curvature over the sources of each task.

    Each source's part is rounded to a grid on which doubles add up exactly, so the
    order of tasks and rows changes nothing.
    """
    grid = 2.0 ** (np.ceil(np.log2(np.maximum(aims, 1))) - 50)
    grids = np.minimum(grid[:, None], grid)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given, bend = np.zeros(CLASSES), np.zeros((CLASSES, CLASSES))
        for batch in batches:
            words, rate, _ = _sources(batch, tilts, most)
            given += np.rint(words * rate / grid).sum(axis=0)
            for slope in np.where(rate < most, words * rate, 0.0):
                own = np.diag(slope) - np.outer(slope, slope) / max(slope.sum(), 1e-300)
                bend += np.rint(own / grids)
        yield pd.DataFrame({"place": np.arange(CLASSES + CLASSES ** 2), "part": np.r_[given * grid, (bend * grids).ravel()]})
    return sums


def class_tilts(sources: DataFrame, most: float = MAX_COPIES, slack: float = SLACK, tolerance: float = 1e-6) -> np.ndarray:
    """Solve the dual of entropy balancing for all token constraints together.

    ``sources`` has a row per source: ``source, target, classes, words``, its words
    per class of documents.  Among all rates of at most ``most`` that give each
    source its target, the solution is closest to 1 in relative entropy while every
    class keeps the words it has in the corpus.  Rates are
    ``least(most, exp(source's tilt + class's tilt))``.  Where both can't be met,
    sources come first: a class may miss its words by ``slack`` times its tilt.

    Each Newton step on the classes' tilts sums the derivatives over all sources in
    Spark; the sources' own tilts follow exactly from the classes'.  A step that
    leads past the top of the concave dual is halved.  The driver sees about
    ``CLASSES`` squared numbers a step.
    """
    held = sources.select(F.explode(F.arrays_zip("classes", "words")).alias("_")).groupBy("_.classes").agg(F.sum("_.words").alias("n"))
    aims = np.zeros(CLASSES)
    for c, n in held.collect():
        aims[c] = n
    used = np.flatnonzero(aims)
    tilts, step, rise = np.zeros(CLASSES), np.zeros(CLASSES), 0.0
    while len(used):
        tried = tilts + step
        parts = (sources.mapInPandas(_derivatives(tried, most, aims), "place int, part double")
                 .groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").toPandas()["part"].to_numpy())
        off = aims - parts[:CLASSES] - slack * aims * tried
        if off @ step < -0.01 * rise and np.abs(step).max() > tolerance:
            step, rise = step / 2, rise / 2
            continue
        bend = parts[CLASSES:].reshape(CLASSES, CLASSES) + np.diag(slack * aims)
        tilts, step = tried, np.zeros(CLASSES)
        step[used] = np.linalg.solve(bend[np.ix_(used, used)], off[used])
        rise = off @ step
        if np.abs(step).max() <= tolerance:
            break
    return np.round(tilts + step, 8)


def balanced_rates(sources: DataFrame, most: float = MAX_COPIES) -> DataFrame:
    """The rate of each class of documents in each source: ``source, class, rate``.  See ``class_tilts``."""
    tilts = class_tilts(sources, most)

    def rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, rate, _ = _sources(batch, tilts, most)
            yield pd.DataFrame({"source": batch["source"], "class": batch["classes"],
                                "rate": [r[np.asarray(c, int)] for r, c in zip(rate, batch["classes"])]})
    found = sources.mapInPandas(rates, "source string, class array<int>, rate array<double>")
    return found.select("source", F.explode(F.arrays_zip("class", "rate")).alias("_")).select("source", "_.class", "_.rate")


def _round_block(block: pd.DataFrame) -> pd.DataFrame:
    """Turn rates into whole copies, carrying the words over or under to the next, shorter document."""
    block = block.sort_values(["size", "_spread", FILE_ID, ROW_ID], ascending=[False, True, True, True])
    size, rate = block["size"].to_numpy(float), block["rate"].to_numpy(float)
    low = np.floor(rate + 1e-9)
    copies, owed = low.astype("int64"), 0.0
    for i, short in enumerate((rate - low) * size):
        owed += short
        if owed > 0 and rate[i] > low[i] and 2 * owed >= size[i]:
            copies[i] += 1
            owed -= size[i]
    block["copies"] = copies
    return block


def mix(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), text: str = "text",
        source: str = "source", key: str = "doc_id") -> DataFrame:
    """How many copies of each document bring every source to its target words.

    Documents are classed by the binary logarithm of their words.  Rates come from
    ``balanced_rates``, so that the mix also keeps the corpus's lengths: a source of
    short texts that is repeated doesn't crowd out long ones.  Then blocks of about ``BLOCK_ROWS`` documents of
    one source are rounded on their own, longest first, so a source ends within
    about its shortest documents of its target and a dominant source spreads over
    many tasks.  Only sizes and ids move.  Equal input gives equal copies.

    NULL text has size 0 and is kept once; repeated rows count as documents of
    their own; an empty table gives an empty one.  Returns the key as ``doc_id``
    with ``size, source_size, target, rate, copies, taken`` and the row identity.
    """
    narrow = saved(docs.select(
        F.col(FILE_ID), F.col(ROW_ID), F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size")).withColumn("class", F.length(F.bin("size")) - 1), "mix-sizes")
    cells = narrow.groupBy("source", "class").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n_docs"),
                                          F.array_sort(F.collect_list(F.struct("class", "words"))).alias("cells"))
    sources = saved(source_targets(sources, weights), "mix-targets")
    rates = balanced_rates(sources.where("source_size > 0").select(
        "source", "target", F.col("cells.class").alias("classes"), F.col("cells.words").alias("words")))
    plan = saved(sources.select("*", F.explode("cells.class").alias("class")).drop("cells")
                 .join(rates.select(F.col("source").alias("_s"), F.col("class").alias("_c"), "rate"),
                       F.col("source").eqNullSafe(F.col("_s")) & (F.col("class") == F.col("_c")), "left")
                 .select(F.col("source").alias("_source"), F.col("class").alias("_class"), "source_size", "n_docs", "target", "rate"), "mix-plan")
    rated = (narrow.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class")))
             .withColumn("rate", F.when(F.col("size") > 0, F.col("rate")).otherwise(1.0))
             .withColumn("_spread", F.xxhash64("doc_id", "size"))
             .withColumn("_block", F.pmod("_spread", F.ceil(F.col("n_docs") / BLOCK_ROWS)))
             .select("_source", "_block", "_spread", FILE_ID, ROW_ID, "doc_id", "size", "source_size",
                     "target", "rate"))
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rated.schema) + ", copies bigint"
    return (rated.groupBy("_source", "_block").applyInPandas(_round_block, out)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_source", "_block", "_spread"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """Words taken from each document: ``doc_id, size, source_size, target, taken, copies``."""
    return mix(identified(docs)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0)) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    rows = identified(docs, "mix-documents")
    copies = mix(rows, weights).where("copies > 0").select(
        F.col(FILE_ID).alias("_f"), F.col(ROW_ID).alias("_r"), F.col("copies").alias("_copies"))
    repeated = rows.join(copies, (F.col(FILE_ID) == F.col("_f")) & (F.col(ROW_ID) == F.col("_r")))
    return (repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
