"""Pack tokenised documents into as few training sequences of fixed length as possible.

Documents become pieces no longer than a sequence.  How well pieces go together
depends only on their lengths, of which there are at most as many as a sequence
has tokens.  So a plan says how many sequences of each pattern of lengths to fill,
and stays small however many documents there are.  A grouping genetic algorithm
improves plans on islands, which run as Spark tasks and send their best plan to the
next island after each epoch.  The pieces then take their places in the best plan
by their rank among pieces of their length.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidewater.llm.rows import saved

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = b"\0\0\0\0"
WORDS_KEPT = 1_500_000
BYTES_AT_ONCE = 1 << 20
BREAK = "\x01"
#: A run of Latin letters and a run of signs after it, which the tokenizer always takes apart and leaves as they are.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
#: The first bytes of accents that stand alone and may join the letter before them.
LOOSE_ACCENTS = b"\xcc", b"\xcd"
#: Byte-level tokenizers have a printable character for every byte; other bytes than these are numbered from 256.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

ISLANDS = 6
EPOCHS = 3
GENERATIONS = 8
POPULATION = 6
PLAN_SCHEMA = "island int, patterns array<array<int>>, counts array<bigint>"

#: How many sequences hold pieces of exactly these lengths, which are in descending order.
Plan = Counter[tuple[int, ...]]


# --- token ids -----------------------------------------------------------------------------

def _lower(text: bytes) -> bytes:
    """A-Z in lower case, unless an accent could then join a letter that it doesn't join in upper case."""
    return text if any(a in text for a in LOOSE_ACCENTS) else text.lower()


class WordTokens:
    """Token ids of texts, found once per word.

    For tokenizers that never join tokens across white space.  Ids are kept as
    little-endian 32-bit bytes, so a text's ids are its words' bytes joined.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[bytes, bytes] = {}

    def _run(self, run: bytes) -> bytes:
        if (ids := self.runs.get(run)) is None:
            text = run.decode() if run.isascii() else run.decode("latin-1").translate(BYTE_CHARACTERS)
            ids = self.runs[run] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(text)])
        return ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        """Find the ids of new words, from their runs if they are plain.

        The others are encoded in one call, a control character standing between each two.
        """
        mark, other = self._ids(BREAK), []
        for word in words:
            if runs := PLAIN_WORD.fullmatch(word):
                letters, signs = runs.groups()
                self.words[word] = self._run(letters) + self._run(signs) if signs else self._run(letters)
            elif BREAK.encode() in word:
                self.words[word] = self._ids(word.decode()).tobytes()
            else:
                other.append(word)
        ids = self._ids(f" {BREAK} ".join(w.decode() for w in other))
        ends = np.append(np.flatnonzero(ids == mark[-1]), len(ids) + len(mark) - 1)
        if len(mark) != 1 or len(ends) != len(other):
            self.words.update((w, self._ids(w.decode()).tobytes()) for w in other)
            return
        begin, raw = 0, ids.tobytes()
        for word, end in zip(other, ends.tolist()):
            self.words[word] = raw[4 * begin:4 * end]
            begin = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [_lower(t.encode()).split() if t else [] for t in texts]
        wanted = set().union(*split)
        if len(self.words) > WORDS_KEPT:
            self.words, self.runs = {}, {}
        self._learn(wanted.difference(self.words))
        own = {w: self.words[w] for w in wanted}
        return [b"".join(map(own.__getitem__, words)) for words in split]


@lru_cache(1)
def _word_tokens(path: str) -> WordTokens:
    """One per Python worker, which serves many tasks."""
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and a final 0, cut after each ``size`` ids: ``doc_id, piece, start, length, ids_crc32``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        for batch in batches:
            held = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
            for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(held)) + 1) if len(batch) else ():
                part, rows = batch.slice(at[0], len(at)), []
                for doc, ids in zip(part["doc_id"].to_pylist(), tokens.encode(part["text"].to_pylist())):
                    ids += END_ID
                    rows += [(doc, i, i * size, len(x) // 4, zlib.crc32(x)) for i, x in enumerate(
                        ids[b:b + 4 * size] for b in range(0, len(ids), 4 * size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [part["doc_id"].type, pa.int32(), *[pa.int64()] * 3])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


# --- plans ---------------------------------------------------------------------------------

def best_fit(plan: Plan, supply: dict[int, int], size: int) -> Plan:
    """Add the supply, longest pieces first, each to the sequence that it leaves least room in."""
    room: dict[int, Plan] = {}
    open_gaps = 0

    def put(pattern: tuple[int, ...], count: int) -> None:
        nonlocal open_gaps
        gap = size - sum(pattern)
        room.setdefault(gap, Counter())[pattern] += count
        open_gaps |= 1 << gap

    for pattern, count in plan.items():
        put(pattern, count)
    for length in sorted(supply, reverse=True):
        left = supply[length]
        while left:
            fitting = open_gaps >> length
            if not fitting:
                fit = size // length
                if left >= fit:
                    put((length,) * fit, left // fit)
                if left % fit:
                    put((length,) * (left % fit), 1)
                break
            gap = (fitting & -fitting).bit_length() - 1 + length
            pattern, count = room[gap].popitem()
            fit = min(gap // length, left)
            used = min(count, left // fit)
            if count > used:
                room[gap][pattern] = count - used
            elif not room[gap]:
                open_gaps ^= 1 << gap
            put(tuple(sorted(pattern + (length,) * fit, reverse=True)), used)
            left -= fit * used
    return Counter({p: n for by in room.values() for p, n in by.items() if n})


def fitness(plan: Plan, size: int) -> tuple[int, float]:
    """Few sequences first; then room left in few of them, where other pieces can use it."""
    return sum(plan.values()), -sum(n * (sum(p) / size) ** 2 for p, n in plan.items())


def _take(plan: Plan, supply: dict[int, int], wanted: Iterable[tuple[tuple[int, ...], int]]) -> None:
    """Add whole sequences to the plan, as many as the supply still has all pieces for."""
    for pattern, count in wanted:
        need = Counter(pattern)
        count = min(count, *(supply[length] // n for length, n in need.items()))
        if count > 0:
            plan[pattern] += count
            for length, n in need.items():
                supply[length] -= n * count


def crossover(ours: Plan, theirs: Plan, lengths: dict[int, int], size: int, rng: random.Random) -> Plan:
    """A child that gets well-filled sequences of both parents whole.

    Those of one parent go in first.  Of the other's, only those stay whose pieces
    are not in use yet, and the pieces of the rest are displaced and go where they
    fit best.  Badly filled sequences are always broken up.
    """
    supply, child = dict(lengths), Counter()
    gaps = sorted(size - sum(p) for p in ours)
    limit = gaps[int(len(gaps) * rng.uniform(0.3, 0.9))] if gaps else 0
    _take(child, supply, [(p, -(-n * rng.randint(1, 4) // 4)) for p, n in ours.items() if size - sum(p) <= limit])
    rest = [(p, n) for p, n in theirs.items() if size - sum(p) <= limit]
    rng.shuffle(rest)
    _take(child, supply, rest)
    return best_fit(child, {length: n for length, n in supply.items() if n}, size)


def evolve(plans: list[Plan], lengths: dict[int, int], size: int, seed: str) -> list[Plan]:
    """The fittest plans after some generations, best first.

    An island without plans starts from best fit, and from variants that fill some
    lengths later than their turn.
    """
    rng = random.Random(seed)
    while lengths and len(plans) < POPULATION:
        late = {length: n for length, n in lengths.items() if plans and rng.random() < 0.3}
        first = best_fit(Counter(), {length: n for length, n in lengths.items() if length not in late}, size)
        plans.append(best_fit(first, late, size))
    for _ in range(GENERATIONS if lengths else 0):
        plans.sort(key=lambda p: fitness(p, size))
        ours, theirs = plans[0], rng.choice(plans[1:])
        if rng.random() < 0.5:
            ours, theirs = theirs, ours
        plans[-1] = min(plans[-1], crossover(ours, theirs, lengths, size, rng), key=lambda p: fitness(p, size))
    return sorted(plans, key=lambda p: fitness(p, size))


def best_plan(packed: DataFrame, size: int) -> Plan:
    """The best plan of all islands for the pieces' lengths; ``packed`` needs a column ``length``.

    Only the count of each length, at most ``size`` of them, reaches the driver and the islands.
    """
    lengths = {r.length: r["count"] for r in packed.groupBy("length").count().collect()}
    spark = packed.sparkSession

    def epoch(number: int):
        def run(groups: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in groups:
                for island, rows in frame.groupby("island"):
                    plans = [Counter({tuple(p.tolist()): int(n) for p, n in zip(r.patterns, r.counts)})
                             for r in rows.itertuples() if r.counts is not None]
                    plans = evolve(sorted(plans, key=lambda p: fitness(p, size)), lengths, size, f"{number} {island}")
                    yield pd.DataFrame([(island, [list(p) for p in plan], list(plan.values())) for plan in plans],
                                       columns=["island", "patterns", "counts"])
        return run

    home = spark.range(ISLANDS).select(F.col("id").cast("int").alias("island"),
                                       F.lit(None).cast("array<array<int>>").alias("patterns"),
                                       F.lit(None).cast("array<bigint>").alias("counts"))
    for number in range(EPOCHS):
        lived = home.repartition(ISLANDS, "island").sortWithinPartitions("island")
        lived = saved(lived.mapInPandas(epoch(number), PLAN_SCHEMA).withColumn("_rank", _plan_rank()), f"islands-{number}")
        elite = lived.where("_rank = 1").withColumn("island", (F.col("island") + 1) % ISLANDS)
        home = lived.unionByName(elite).drop("_rank")
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    best = lived.where("_rank = 1").orderBy(total, "island").first()
    return Counter({tuple(p): n for p, n in zip(best.patterns, best.counts)}) if best else Counter()


def _plan_rank():
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    return F.row_number().over(Window.partitionBy("island").orderBy(total, F.size("patterns")))


# --- places --------------------------------------------------------------------------------

def _slots(plan: Plan, first: int) -> dict[int, np.ndarray]:
    """For each length its slots: first rank, copies in a sequence, first sequence, offset of the first copy."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter[int] = Counter()
    for pattern, count in plan.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            slots.setdefault(length, []).append((taken[length], copies, first, offset))
            taken[length] += copies * count
            offset += copies * length
        first += count
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(cut: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset`` to ``doc_id, piece, length, ...``.

    Pieces of one length are dealt into as many parts as there are shuffle partitions,
    and their ranks follow from the parts' sizes, so no length needs a single task.
    """
    parts = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy("length", "_part").count()
              .select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before")))
    ranked = (dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")))
              .join(starts, ["length", "_part"]).withColumn("_rank", F.col("_rank") - 1 + F.col("_before")))
    slots = _slots(best_plan(cut, size), 0)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spots = np.zeros((len(frame), 2), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                ranks, at = frame["_rank"].to_numpy()[rows], slots[length]
                rank0, copies, first, offset = at[np.searchsorted(at[:, 0], ranks, "right") - 1].T
                spots[rows, 0] = first + (ranks - rank0) // copies
                spots[rows, 1] = offset + (ranks - rank0) % copies * length
            yield frame[kept].assign(sequence_id=spots[:, 0], offset=spots[:, 1])

    kept = cut.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.select(*kept, "_rank").mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's place in sequences of at most ``size`` tokens, each document ended by id 0.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut.  A NULL or empty text is a piece of one
    token, repeated rows are packed each time, and no documents give no rows.
    The tokenizer file is in ``tokenizer_dir`` or the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(saved(pieces(docs, path, size), "pieces"), size)
