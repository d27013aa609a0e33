"""Quality rules whose cutoffs keep the rate of wrongly rejected good documents under control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.rows import WHITE_SPACE, saved, words

MEASURES = "_measures"
WINDOW = 5
STEPS = 64
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs again in the array of window hashes."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(F.array(ordered), lambda s: F.sort_array(F.transform(F.filter(
        s, lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | F.lit(False), F.lit(False))
        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))[0]
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(repeated, start, lambda a, p: F.struct(
        (a["total"] + p + WINDOW - F.greatest(p, a["end"])).alias("total"), (p + WINDOW).alias("end")))["total"]


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with a struct of counts over the whole text.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, markup-like
    characters; ``n_lines`` with a word and ``n_dup_lines`` equal to an earlier
    one; ``n_repeat_words``, words in 5-word windows found twice or more.  NULL
    and blank texts count 0 everywhere.  The steps are separate projections so
    that the word array and the window hashes are each made once per row.
    """
    columns = [F.col(f"`{c}`") for c in (keep if keep is not None else docs.columns)]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    split = docs.select(*columns, words(F.col(text)).alias("_w"), lines.alias("_l"),
                        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).alias("_sym"))
    w = F.col("_w")
    hashes = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        *columns, hashes.alias("_h"), F.size(w).alias("_n"), F.length(F.array_join(w, "")).alias("_chars"), "_sym",
        F.size("_l").alias("_lines"), (F.size("_l") - F.size(F.array_distinct("_l"))).alias("_dup"))
    h = F.col("_h")
    repeats = F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0)
    counts = {"n_words": F.col("_n"), "word_chars": F.col("_chars"), "n_symbols": F.col("_sym"),
              "n_lines": F.col("_lines"), "n_dup_lines": F.col("_dup"), "n_repeat_words": repeats}
    return hashed.select(*columns, F.struct(*[c.cast("bigint").alias(n) for n, c in counts.items()]).alias(MEASURES))


def base_failed() -> Column:
    """Too few words, or too many of them repeated."""
    m = F.col(MEASURES)
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _levels() -> dict[str, Column]:
    """Each rule's measure on a fixed scale of 0 to ``STEPS``; higher is more suspect."""
    m = F.col(MEASURES)
    shares = {"symbols": m["n_symbols"] / m["n_words"], "repeats": m["n_repeat_words"] / m["n_words"],
              "dup_lines": m["n_dup_lines"] / m["n_lines"], "long_words": m["word_chars"] / m["n_words"] / 32}
    return {n: F.coalesce(F.floor(F.least(s, F.lit(1.0)) * STEPS), F.lit(0)).cast("int") for n, s in shares.items()}


def binomial_tail(wrong: Column, trials: Column, rate: float) -> Column:
    """P(at most ``wrong`` of ``trials``) at the given rate, summed exactly in log space.

    From the mean upwards it is about a half or more, which no test accepts; there it is 1.
    """
    first = trials * F.log1p(F.lit(-rate))
    odds = F.log(F.lit(rate)) - F.log1p(F.lit(-rate))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((trials - j + 1) / j) + odds
        high = F.greatest(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log(F.exp(a["sum"] - high) + F.exp(term - high))).alias("sum"))

    seq = F.when(wrong > 0, F.sequence(F.lit(1).cast("bigint"), wrong)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(seq, F.struct(first.alias("term"), first.alias("sum")), add)["sum"]
    return F.when(wrong < trials * rate, F.exp(total)).otherwise(1.0)


def certified_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02,
                      error: float = 0.05) -> DataFrame:
    """Per stratum and rule, a level from which on documents are rejected.

    ``docs`` is measured; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad;
    a document with both counts as good).  With probability at least
    ``1 - error``, in every stratum at once, the rules together reject at most
    ``limit`` of the good documents: each rule gets an equal part of ``limit``,
    and each level of each rule in each stratum is tested with the exact binomial
    bound at an equal part of ``error`` (Bonferroni).  Of the levels that pass,
    the one that best separates bad from good is taken, the most lenient on a
    tie; if none helps, the rule has no cutoff there.  Returns ``_stratum`` and a
    column per rule, NULL for no cutoff.
    """
    rules = _levels()
    known = labels.where("doc_id is not null and quality is not null").groupBy(
        F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_good"))
    marked = (docs.where(~base_failed()).join(known, docs["doc_id"] == F.col("_id"))
              .select(F.col(stratum).alias("_stratum"), "_good", F.explode(F.array(*[
                  F.struct(F.lit(n).alias("rule"), c.alias("level")) for n, c in rules.items()])).alias("_r"))
              .groupBy("_stratum", "_r.rule", "_r.level")
              .agg(F.sum("_good").cast("bigint").alias("good"), F.sum(1 - F.col("_good")).cast("bigint").alias("bad")))
    marked = saved(marked, "quality-levels")
    strata = max(1, marked.select("_stratum").distinct().count())
    group = Window.partitionBy("_stratum", "rule")
    above = group.orderBy(F.col("level").desc())
    tested = (marked.select("*", F.sum("good").over(above).alias("wrong"), F.sum("bad").over(above).alias("right"),
                            F.sum("good").over(group).alias("n_good"), F.sum("bad").over(group).alias("n_bad"))
              .where("level > 0 and n_good > 0 and n_bad > 0")
              .withColumn("_tail", binomial_tail(F.col("wrong"), F.col("n_good"), limit / len(rules)))
              .where(F.col("_tail") <= error / (strata * len(rules) * STEPS))
              .withColumn("_gain", F.col("right") / F.col("n_bad") - F.col("wrong") / F.col("n_good"))
              .where("_gain > 0"))
    best = tested.groupBy("_stratum", "rule").agg(F.max(F.struct("_gain", "level"))["level"].alias("level"))
    return saved(best.groupBy("_stratum").agg(*[
        F.max(F.when(F.col("rule") == n, F.col("level"))).alias(f"_cut_{n}") for n in rules]), "quality-cutoffs")


def judged(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured ``docs`` with ``_kept``: false where a base rule or a certified cutoff rejects."""
    over = [F.coalesce(level >= F.col(f"_cut_{n}"), F.lit(False)) for n, level in _levels().items()]
    rejected = base_failed()
    for x in over:
        rejected = rejected | x
    return (docs.join(cutoffs, docs[stratum].eqNullSafe(cutoffs["_stratum"]), "left")
            .withColumn("_kept", ~rejected).drop(*cutoffs.columns))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every document: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept``."""
    rows = saved(measured(docs, keep=["doc_id", "lang"]), "quality-measures")
    m = F.col(MEASURES)
    return judged(rows, certified_cutoffs(rows, labels)).select(
        "doc_id", *[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), F.col("_kept").alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns; measured texts are written once, not read twice."""
    rows = saved(measured(docs), "quality-documents")
    return (judged(rows, certified_cutoffs(rows, labels)).where("_kept")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
