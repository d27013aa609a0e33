"""Exact n-gram Jaccard join of documents over prefix trees, and the groups it links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved
from tidewater.llm.wordbytes import Words, mix64, word_slices
from tidewater.operators.graph import connected_components

COMMON = np.uint64(1 << 63)
COUNTED_AT_ONCE = 3_000_000
LEAST_COUNT = 2
#: N-grams of a set that is sent whole to be ordered.
SHORT = 200
#: A sketch of each set: one bit for each of 512 classes of n-grams, set if the set has an odd number of them.
ODD = [f"odd{i}" for i in range(8)]
OF_SET = ("id", "n", "before", "component", *ODD)
COMMON_SHARE = 10_000
FILTER_WORDS = 1 << 17
#: Bytes kept of each hash when whole sets are compared; two sets of 10,000 falsely share one in 0.02% of cases.
PACKED_BYTES = 5


def _sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its n-grams, 63 bits each."""
    counts = words.counts()
    begins = np.cumsum(counts) - counts
    hashes = {width: words.ngrams(width) >> np.uint64(1)}
    for n, begin in zip(counts.tolist(), begins.tolist()):
        length = min(n, width)
        if length and length not in hashes:
            hashes[length] = words.ngrams(length) >> np.uint64(1)
        yield np.unique(hashes[length][begin:begin + n - length + 1]) if length else np.empty(0, np.uint64)


def _set_id(grams: np.ndarray) -> int:
    """The same for equal sets, whatever their order; signed for Spark."""
    return int(mix64(mix64(grams).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The set in global order: by hash, but n-grams found in many documents last."""
    if len(common) and len(grams):
        place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        grams = np.sort(np.where(common[place] == grams, grams | COMMON, grams))
    return grams


def _packed(grams: np.ndarray) -> bytes:
    """The first bytes of each hash; packed sets sort like the sets themselves."""
    return grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // PACKED_BYTES, 8), np.uint8)
    wide[:, :PACKED_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, PACKED_BYTES)
    return wide.view(">u8").ravel().astype(np.uint64)


def _describe(width: int):
    """Set id and size of every document, and n-grams counted often in this part of the corpus."""
    def frequent(pending: list[np.ndarray]) -> tuple[list, list]:
        values, counts = np.unique(np.concatenate(pending), return_counts=True)
        often = counts >= LEAST_COUNT
        return values[often].astype(np.int64).tolist(), counts[often].tolist()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, held = [], 0
        for batch in batches:
            ids, sizes = [], []
            grams: list = [[]] * batch.num_rows
            counts: list = [[]] * batch.num_rows
            for _, words in word_slices(batch["_text"]):
                for own in _sets(words, width):
                    ids.append(_set_id(own))
                    sizes.append(len(own))
                    pending.append(own)
                    held += len(own)
                    if held >= COUNTED_AT_ONCE:
                        grams[len(ids) - 1], counts[len(ids) - 1] = frequent(pending)
                        pending, held = [], 0
            if pending and batch.num_rows:
                grams[-1], counts[-1] = frequent(pending)
                pending, held = [], 0
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["_text"]).columns, pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(grams, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                [*[n for n in batch.schema.names if n != "_text"], "id", "n", "grams", "counts"])
    return describe


def common_grams(described: DataFrame, rows: int) -> np.ndarray:
    """The n-grams of more than one document in ``COMMON_SHARE``, sorted.

    Counts come from all documents, less what is rare in each part of the corpus.
    There are at most ``COMMON_SHARE`` times as many as a document has n-grams on
    average, so the array stays small.  It only steers the order: any array gives
    the same links, a good one gives fewer candidates.
    """
    counted = (described.where(F.size("grams") > 0).select(F.explode(F.arrays_zip("grams", "counts")).alias("x"))
               .groupBy("x.grams").agg(F.sum("x.counts").alias("n"))
               .where(F.col("n") > max(8, rows // COMMON_SHARE)).select("grams"))
    return np.sort(counted.toPandas()["grams"].to_numpy(np.int64).astype(np.uint64))


def _odd_classes(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount((grams >> np.uint64(7)).astype(np.int64) & 511, minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _small(percent: int) -> int:
    """Hashes below this one make up twice as many n-grams of a set as it may have foreign to a linked one."""
    return min(1 << 63, (1 << 63) * (100 - percent) // 50)


def _samples(common: Broadcast, width: int, percent: int):
    """N-grams of each set that may come into its prefix: all of a short set, and the small hashes of a long one.

    ``held`` counts the small ones.  In the rare case that they are no more than a linked set may
    lack, the set is ``open``: it gives all its n-grams, and none is cut off.  Of equal sets
    in one Arrow batch, the first stands for all.
    """
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, seen = [], [], set()
            for _, words in word_slices(batch["_text"]):
                for own in _sets(words, width):
                    if (n := len(own)) and (name := _set_id(own)) not in seen:
                        seen.add(name)
                        held = int(np.searchsorted(own, np.uint64(_small(percent))))
                        unsure = 100 * n >= percent * SHORT and held <= (100 - percent) * n // 100
                        rows.append((name, n, held, int(unsure), *_odd_classes(own)))
                        grams.append(_ordered(own if unsure or n <= SHORT else own[:held], common.value).view(np.int64))
            columns = np.array(rows, np.int64).reshape(-1, 4 + len(ODD)).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(grams, pa.list_(pa.int64()))],
                                             ["id", "n", "held", "open", *ODD, "grams"])
    return samples


def prefix_entries(samples: DataFrame, percent: int) -> DataFrame:
    """The first n-grams of every set, ``gram, id, n, before``, rarest first: sets that are similar enough share at least one.

    Short sets are ordered as a whole, long ones by their small hashes, and those that may be
    linked with either both ways.  N-grams of a single set link nothing, so only their number
    matters: they take the first places.  Few others fit in, except for near copies.
    ``before`` counts the n-grams ahead of this one in its order, the least if it has two.
    """
    entries = samples.select("id", F.explode("grams").alias("gram"))
    own = Window.partitionBy("gram")
    rare = (entries.where("gram >= 0").select("gram", "id", F.count(F.lit(1)).over(own).alias("_df"), F.min("id").over(own).alias("_a"),
                                              F.max("id").over(own).alias("_b")).where("_a < _b").drop("_a", "_b"))
    common = entries.where("gram < 0")
    shared = rare.unionByName(common.join(common.groupBy("gram").agg(F.count(F.lit(1)).alias("_df")), "gram"))
    sizes = samples.groupBy("id").agg(*[F.max(c).alias(c) for c in ("n", "held", "open")])
    shared = shared.withColumn("_small", F.col("gram").bitwiseAND((1 << 63) - 1) < F.lit(min(_small(percent), (1 << 63) - 1)))

    for name, by in (("_all", ()), ("_held", ("_small",))):
        order = F.dense_rank().over(Window.partitionBy("id", *by).orderBy(F.col("gram") < 0, "_df", "gram"))
        shared = shared.withColumn(name, order).withColumn(name, F.col(name) - 1 - F.max(name).over(Window.partitionBy("id", *by)))
    most = F.floor((100 - percent) * F.col("n") / 100)
    whole, held = F.col("n") + F.col("_all"), F.col("held") + F.col("_held")
    places = [F.when(F.col("open") == 1, 0), F.when((F.col("n") <= SHORT) & (whole <= most), whole),
              F.when(F.col("_small") & (100 * F.col("n") >= percent * SHORT) & (held <= most), held)]
    return (shared.join(sizes, "id").select("gram", "id", "n", F.least(*places).alias("before")).where("before is not null").distinct())


def _place_bits(file: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a row stands in the bit filter: a word and a bit."""
    mixed = mix64(file.astype(np.int64).view(np.uint64) + mix64(row.astype(np.int64).view(np.uint64)))
    return (mixed >> np.uint64(6)) % np.uint64(FILTER_WORDS), mixed & np.uint64(63)


def _filter_of(rows: DataFrame) -> np.ndarray:
    """A bit filter of fixed size that lets the given rows through, and few others while they are few."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = _place_bits(batch["_f"].to_numpy(), batch["_r"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array((np.uint64(1) << bit).view(np.int64))],
                                             ["word", "bit"])
    found = rows.mapInArrow(bits, "word bigint, bit bigint").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _whole_sets(common: Broadcast, wanted: Broadcast, width: int):
    """Whole ordered sets of the rows that the filter lets through."""
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = _place_bits(batch[FILE_ID].to_numpy(), batch[ROW_ID].to_numpy())
            asked = batch.filter(pa.array((wanted.value[word] >> bit & np.uint64(1)).astype(bool)))
            for first, words in word_slices(asked["_text"]):
                own = [_packed(_ordered(x, common.value)) for x in _sets(words, width)]
                part = asked.slice(first, len(own))
                yield pa.RecordBatch.from_arrays([part[FILE_ID], part[ROW_ID], pa.array(own, pa.binary())],
                                                 [FILE_ID, ROW_ID, "grams"])
    return whole_sets


def _walk(percent: int):
    """Compare each group's sets with the group's head in trie order.

    Sets arrive sorted by their n-grams, so consecutive ones are neighbours in a
    prefix tree: what the shared branch has in common with the head is known from
    the set before.  A branch with more n-grams foreign to the head than any
    linked set can have is left out with everything below it.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, group, last, overlap, dead = np.empty(0, np.uint64), None, np.empty(0, np.uint64), np.zeros(1, np.int64), 0
        for batch in batches:
            heads, ids = [], []
            for lead, salt, member, own, packed in zip(*[batch[c].to_pylist() for c in ("lead", "salt", "member", "id")], batch["grams"]):
                grams = _unpacked(packed.as_py())
                if not member:
                    head, group, last, overlap, dead = grams, (lead, salt), grams[:0], np.zeros(1, np.int64), 0
                    foreign = len(head) * (100 - percent) // percent
                    continue
                assert group == (lead, salt), "a group starts with its head"
                most = min(len(last), len(grams))
                differs = np.flatnonzero(last[:most] != grams[:most])
                shared = int(differs[0]) if len(differs) else most
                if dead and shared >= dead:
                    continue
                tail = grams[shared:]
                hit = head[np.minimum(np.searchsorted(head, tail), len(head) - 1)] == tail
                overlap = np.r_[overlap[:shared + 1], overlap[shared] + np.cumsum(hit)]
                last = grams
                missed = np.arange(len(overlap)) - overlap > foreign
                dead = int(np.argmax(missed)) if missed[-1] else 0
                both = int(overlap[-1])
                if 100 * both >= percent * (len(head) + len(grams) - both):
                    heads.append(lead)
                    ids.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(heads, pa.int64()), pa.array(ids, pa.int64())], ["src", "dst"])
    return walk


def verified(pairs: DataFrame, firsts: DataFrame, rows: DataFrame, common: Broadcast, width: int, percent: int) -> DataFrame:
    """Those of the ``(lead, id)`` pairs whose sets are similar enough, as ``src, dst``.

    ``firsts`` names one document per set id.  Only these documents' sets are made
    again, and each goes straight to the groups that need it.  Every lead's
    candidates form a group; large groups are cut into parts that each get the
    lead's set, and rows stream through, so no group is held in memory.
    """
    parts = pairs.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / 500).alias("_parts")).withColumnRenamed("lead", "_lead")
    dealt = (pairs.join(parts, F.col("lead") == F.col("_lead"))
             .select("lead", F.pmod(F.xxhash64("id"), "_parts").cast("int").alias("salt"), "id"))
    roles = dealt.withColumn("member", F.lit(1)).unionByName(
        dealt.select("lead", "salt", F.col("lead").alias("id"), F.lit(0).alias("member")).distinct())
    roles = saved(roles.join(firsts, "id"), "similar-roles")
    wanted = rows.sparkSession.sparkContext.broadcast(_filter_of(roles.select("_f", "_r").distinct()))
    sets = rows.select(FILE_ID, ROW_ID, "_text").mapInArrow(
        _whole_sets(common, wanted, width), f"{FILE_ID} bigint, {ROW_ID} bigint, grams binary")
    return (roles.join(sets, (F.col("_f") == F.col(FILE_ID)) & (F.col("_r") == F.col(ROW_ID)))
            .select("lead", "salt", "member", "id", "grams").repartition("lead", "salt")
            .sortWithinPartitions("lead", "salt", "member", "grams")
            .mapInArrow(_walk(percent), "src bigint, dst bigint"))


def _alike_in_size(a: str, b: str, percent: int):
    return percent * F.greatest(a, b) <= 100 * F.least(a, b)


def _may_link(a: str, b: str, percent: int):
    """Sizes are alike, and the sets aren't sure to differ in more n-grams than linked ones may.

    If this is the first one that they have in common, those before it are all
    different; later common ones may fail this.  And each class of which one set has an odd
    number and the other an even one holds a difference.
    """
    classes = sum(F.bit_count(F.col(f"{c}_{a}").bitwiseXOR(F.col(f"{c}_{b}"))) for c in ODD)
    differ = F.greatest(F.col(f"before_{a}") + F.col(f"before_{b}"), classes)
    return (_alike_in_size(f"n_{a}", f"n_{b}", percent)
            & ((100 + percent) * differ <= (100 - percent) * (F.col(f"n_{a}") + F.col(f"n_{b}"))))


def _side(entries: DataFrame, side: str) -> DataFrame:
    return entries.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in OF_SET])


def _spread(entries: DataFrame, column: str) -> DataFrame:
    """Entries whose n-gram has several values of ``column``; ``lead, lead_n`` is the set with the least.

    Only common n-grams have many entries.  Theirs are aggregated before the
    shuffle and joined, so none needs a task of its own; all others take one
    shuffle in all.
    """
    least, last = F.min(F.struct(F.col(column).alias("value"), "id", "n")), F.max(column)
    common, rare = entries.where("gram < 0"), entries.where("gram >= 0")
    own = Window.partitionBy("gram")
    parts = [common.join(common.groupBy("gram").agg(least.alias("_least"), last.alias("_last")), "gram"),
             rare.select("*", least.over(own).alias("_least"), last.over(own).alias("_last"))]
    several = [part.where("_least.value < _last")
               .select(*entries.columns, F.col("_least.id").alias("lead"), F.col("_least.n").alias("lead_n")).distinct()
               for part in parts]
    return several[0].unionByName(several[1])


def _with_first_lead(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of the least set of each n-gram with the n-gram's other sets.

    Near copies meet the same lead at most of their n-grams.  Sets that meet it at
    less than half of their prefix are left to the last comparison, which knows
    all that two prefixes share.
    """
    return (entries.where("id <> lead").where(_alike_in_size("n", "lead_n", percent))
            .groupBy("lead", "id", "n").agg(F.count(F.lit(1)).alias("_met"))
            .where(200 * F.col("_met") >= (100 - percent) * F.col("n")).select("lead", "id"))


def _with_drawn_leads(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of up to 16 drawn sets of each common n-gram with its sets in other groups.

    Those are the n-grams of large groups of near copies.  Whoever is not similar
    enough to the first lead meets many other members here.
    """
    draw = F.xxhash64("id", "gram")
    leads = (entries.groupBy("gram", F.pmod(draw, F.lit(16))).agg(F.min_by(F.struct(*OF_SET), draw).alias("_lead"))
             .select("gram", *[F.col(f"_lead.{c}").alias(f"{c}_a") for c in OF_SET]))
    return (_side(entries, "b").join(leads, "gram").where("component_a <> component_b").where(_may_link("a", "b", percent))
            .select(F.col("id_a").alias("lead"), F.col("id_b").alias("id")).distinct())


def _with_each_other(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that share an n-gram of their prefixes early enough."""
    return (_side(entries, "a").join(_side(entries, "b"), "gram").where("component_a < component_b")
            .where(_may_link("a", "b", percent)).select(F.col("id_a").alias("lead"), F.col("id_b").alias("id")).distinct())


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups joined by new links; only the groups that these touch are looked at, whatever their sizes."""
    of = groups.select("node", "component")
    ends = (links.join(of.toDF("src", "_a"), "src").join(of.toDF("dst", "_b"), "dst").where("_a <> _b")
            .select(F.col("_a").alias("src"), F.col("_b").alias("dst")).distinct())
    ends = saved(ends, "similar-merges")
    new = connected_components(ends.select(F.explode(F.array("src", "dst")).alias("node")), ends).toDF("component", "_new")
    return saved(groups.join(new, "component", "left").select("node", F.coalesce("_new", "component").alias("component")), "similar-components")


def _once(entries: DataFrame) -> DataFrame:
    """Entries of one n-gram for all that are shared by the same sets, as the many of a repeated passage are."""
    members = F.struct(F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(F.lit(i), "id")) for i in (0, 1)])
    first = entries.groupBy("gram").agg(members.alias("_of")).withColumn("_first", F.min("gram").over(Window.partitionBy("_of")))
    return (entries.join(first.select("gram", "_first"), "gram").groupBy(F.col("_first").alias("gram"), "id", "n", "component")
            .agg(F.min("before").alias("before")))


def _placed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    return entries.join(groups, entries["id"] == groups["node"]).drop("node", "lead", "lead_n")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Documents with equal sets stand behind one set id.  In a global order with
    the rarest n-grams first, two linked sets share one of their first n-grams, one more than
    a linked set may lack.  Of the sets that share one, all are
    first compared with one lead, then with a few drawn ones; what this links need not be
    compared again, so a group of thousands of near copies costs thousands of
    comparisons, not millions.  Then every pair that shares an n-gram and is still
    in different groups is compared, which leaves no link out.

    Words are lower-cased (A-Z) and split at ASCII white space.  Texts with fewer
    words than ``width`` have one n-gram; NULL and blank texts have none and stand
    alone.  Repeated rows count as copies.  Returns the row identity, ``doc_id``,
    ``n_shingles`` and ``component`` (equal within a group, NULL for empty sets).
    """
    rows = identified(docs, "similar-documents").select(FILE_ID, ROW_ID, F.col(key).alias("doc_id"), F.col(text).alias("_text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    described = saved(rows.mapInArrow(_describe(width), (
        f"{FILE_ID} bigint, {ROW_ID} bigint, doc_id {id_type}, id bigint, n bigint, "
        "grams array<bigint>, counts array<bigint>")), "similar-sets")
    context = docs.sparkSession.sparkContext
    common = context.broadcast(common_grams(described, described.count()))
    samples = saved(rows.select("_text").mapInArrow(_samples(common, width, percent), (
        ", ".join(f"{c} bigint" for c in ("id", "n", "held", "open", *ODD)) + ", grams array<bigint>")), "similar-samples")
    entries = saved(_spread(prefix_entries(samples, percent), "id"), "similar-entries")

    sketches = samples.groupBy("id").agg(*[F.max(c).alias(c) for c in ODD])
    firsts = (described.groupBy("id").agg(F.min(F.struct(FILE_ID, ROW_ID)).alias("_first"))
              .select("id", F.col(f"_first.{FILE_ID}").alias("_f"), F.col(f"_first.{ROW_ID}").alias("_r")))
    nodes = entries.select(F.col("id").alias("node")).distinct()

    def links_among(pairs: DataFrame) -> DataFrame:
        return saved(verified(saved(pairs, "similar-pairs"), firsts, rows, common, width, percent), "similar-links")

    groups = saved(connected_components(nodes, links_among(_with_first_lead(entries, percent))), "similar-components")
    groups = _merged(groups, links_among(_with_drawn_leads(saved(_placed(entries.where("gram < 0"), groups).join(sketches, "id"), "similar-common"), percent)))
    groups = _merged(groups, links_among(_with_each_other(saved(_once(_spread(_placed(entries, groups), "component")).join(sketches, "id"), "similar-open"), percent)))
    return (described.join(groups, described["id"] == groups["node"], "left")
            .select(FILE_ID, ROW_ID, "doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "id")).alias("component")))


def document_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` (the least doc_id of the group) for every document."""
    placed = saved(similar_groups(docs, width, percent), "similar-groups")
    least = placed.where("component is not null").groupBy(F.col("component").alias("_c")).agg(F.min("doc_id").alias("_least"))
    return (placed.join(least, F.col("component") == F.col("_c"), "left")
            .select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id")))


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the least id (then place), with its own columns."""
    rows = identified(docs, "distinct-documents")
    placed = saved(similar_groups(rows, width, percent), "similar-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_null"), "doc_id", FILE_ID, ROW_ID)).alias("_first")
    kept = (placed.where("component is not null").groupBy("component").agg(first)
            .select(F.col(f"_first.{FILE_ID}").alias("_f"), F.col(f"_first.{ROW_ID}").alias("_r"))
            .unionByName(placed.where("component is null").select(F.col(FILE_ID).alias("_f"), F.col(ROW_ID).alias("_r"))))
    return (rows.join(kept, (F.col(FILE_ID) == F.col("_f")) & (F.col(ROW_ID) == F.col("_r")), "left_semi")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
