"""Scan texts for credentials; a random forest removes the false positives."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved

SECRET_WORDS = "(?i)(key|token|secret|passw|pwd|auth|credential|bearer|private)"
#: A secret-like name and its assignment, up to where the value or its quote starts.
ASSIGNED = ("(?i:key|token|secret|pass(?:w|phrase|\\b)|pwd|auth|credential|bearer|private)[A-Za-z0-9_.-]{0,40}[\"'\\]]{0,2}"
            "\\s{0,5}(?:={1,3}>?|:=?)\\s{0,5}")
#: Long runs of characters that keys, tokens and encoded bytes are made of.
LONG_RUN = "[A-Za-z0-9+/_.~-]{16,}"


def _assigned_values() -> str:
    """Values of any length and characters after ``ASSIGNED``; the short look back first spares most places the long one.

    A quoted phrase is one value unless it holds a long run or another assignment;
    then its words are looked at one by one.
    """
    quoted = [f"(?<={ASSIGNED}{q})(?:(?![^{q}\\r\\n]*?(?:[=:]|{LONG_RUN}))[^{q}\\r\\n]++(?={q})|[^\\s{q}]++)" for q in "\"'"]
    return f"(?<=[=:>\\s\"'])(?<=[=:>]\\s{{0,5}}[\"']?)(?:{'|'.join(quoted)}|(?<={ASSIGNED})(?!(?<=[=:])[=>])[^\\s\"'<>,;]++)"


CANDIDATE = f"{_assigned_values()}|{LONG_RUN}"
SAMPLE_WORDS = "(?i)(example|sample|dummy|placeholder|changeme|test|fake)"
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 300
MAX_LABELLED = 100_000
FEATURES = ("length", "transitions", "digits", "capitals", "variety", "dictionary", "path_like", "path_sample",
            "secret_before", "assigned", "named", "sample_near", "quoted")


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` commonest lower-case words of at least 3 letters, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).where("length(word) >= 3")
    top = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of every text with its place in code points and the text around it.

    The texts between matches give the context; their lengths, added up per
    text, give the places.  Returns the row identity, ``doc_id, path, value, start,
    before, after`` and ``named``: whether the value is assigned to a secret-like
    name, which may itself be a candidate.  NULL texts have none.
    """
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    found = (identified(docs, "secret-documents")
             .select(FILE_ID, ROW_ID, "doc_id", F.col(path).cast("string").alias("path"), matches.alias("_m"), F.col(text).alias("_t"))
             .where(F.size("_m") > 0)
             .withColumn("_g", F.split("_t", CANDIDATE, -1)))
    parts = F.transform("_m", lambda m, i: F.struct(
        i.alias("i"), m.alias("value"), F.length(F.get("_g", i)).alias("gap"),
        F.right(F.get("_g", i), F.lit(CONTEXT_CHARS)).alias("before"), F.left(F.get("_g", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        F.right(F.concat(F.coalesce(F.get("_m", i - 1), F.lit("")), F.get("_g", i)), F.lit(2 * CONTEXT_CHARS))
        .rlike(ASSIGNED + "[\"']?$").alias("named")))
    rows = found.select(FILE_ID, ROW_ID, "doc_id", "path", F.explode(parts).alias("_p")).select(
        FILE_ID, ROW_ID, "doc_id", "path", "_p.*")
    so_far = Window.partitionBy(FILE_ID, ROW_ID).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("start", F.sum(F.col("gap") + F.length("value")).over(so_far) - F.length("value"))
            .drop("i", "gap"))


def _share(value: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add what the forest looks at: the candidate's length and make-up, its path and its neighbours."""
    value, path = F.col("value"), F.coalesce("path", F.lit(""))
    classes = ("a-z", "A-Z", "0-9")
    change = "|".join(f"(?<=[{c}])(?=[^{c}])" for c in classes)
    known = "(" + "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) + ")"
    columns = {
        "length": F.length(value), "transitions": F.regexp_count(value, F.lit(change)) / F.length(value),
        "digits": _share(value, "[0-9]"), "capitals": _share(value, "[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
        "dictionary": _share(F.lower(value), known) if dictionary else F.lit(0.0),
        "path_like": _share(value, "[/.]"), "path_sample": path.rlike(SAMPLE_WORDS),
        "secret_before": F.col("before").rlike(SECRET_WORDS) | value.rlike(SECRET_WORDS),
        "assigned": F.col("before").rlike("[=:]>?\\s*[\"']?$"), "named": F.col("named"),
        "sample_near": F.concat("before", value, "after").rlike(SAMPLE_WORDS), "quoted": F.col("after").rlike("^[\"']")}
    return found.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"f_{n}") for n, c in columns.items()])


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features").transform(rows)


def train_filter(described: DataFrame, findings: DataFrame, most: int = MAX_LABELLED, trees: int = 40,
                 depth: int = 8) -> RandomForestClassificationModel | None:
    """A forest that tells real findings from false ones.

    ``findings`` has ``doc_id, start, is_secret``: candidates that someone has
    judged.  At most ``most`` of them of either kind are used, those with the
    least hash; both kinds weigh the same.  None if there are not both kinds.
    """
    judged = findings.where("is_secret is not null").groupBy(F.col("doc_id").alias("_d"), F.col("start").alias("_s")).agg(
        F.max(F.col("is_secret").cast("double")).alias("label"))
    rows = described.join(judged, (F.col("doc_id") == F.col("_d")) & (F.col("start") == F.col("_s")))
    chosen = [rows.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id", "start", "value")).limit(most)
              .select("label", *[f"f_{n}" for n in FEATURES]) for kind in (0.0, 1.0)]
    rows = saved(reduce(DataFrame.unionByName, chosen), "secret-findings")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, 1.0 / counts[1.0]).otherwise(1.0 / counts[0.0]) * reduce(add, counts.values()) / 2
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, weightCol="weight", seed=7)
    return forest.fit(_assembled(rows.withColumn("weight", weight)))


def scan_secrets(docs: DataFrame, findings: DataFrame, least: float = 0.5) -> DataFrame:
    """Credentials in all whole texts.

    Returns ``doc_id, start, n_chars, value_sha256, before`` and ``probability``,
    a row per candidate that the forest holds for real with at least ``least``.
    Secrets themselves are not repeated in the result.  Repeated rows are each
    reported.  Without findings of both kinds nothing is removed and the
    probability is NULL.
    """
    described = saved(with_features(candidates(docs), common_words(docs)), "secret-candidates")
    model = train_filter(described, findings)
    if model is None:
        judged = described.withColumn("probability", F.lit(None).cast("double"))
    else:
        judged = (model.transform(_assembled(described)).drop("rawPrediction", "prediction")
                  .withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= least))
    return judged.select("doc_id", F.col("start").cast("bigint").alias("start"), F.length("value").alias("n_chars"),
                         F.sha2("value", 256).alias("value_sha256"), "before", "probability")
