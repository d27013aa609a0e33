"""Ranked search against scores computed term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search
from tidewater.session import table

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    held = [(doc, Counter(terms(text)), len(terms(text))) for doc, text in docs if doc is not None]
    total, length = sum(n > 0 for _, _, n in held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in sorted(set(items), key=repr):
        scores = []
        for doc, counts, n in held:
            m = 25 + 75 * n * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [10, 1 << 20])
def test_scores_and_ties(spark, block):
    texts = ["The cat, the CAT; a cat's tail", "cat", "CAT", "concat cat9 9cat", "", None, " .,; ", "ÉTÉ été Été", "a b a b a b", "x" * 50_000,
             "cat " * 20_000, "the\x00tail tail", *["filler words here"] * 15]
    docs = [*enumerate(texts), (1, "cat"), (None, "cat the tail")]
    items = [(1, "cat tail"), (1, "cat tail"), (2, "Cat cat CAT the"), (3, ""), (4, None), (5, "été"), (6, "filler"), (None, "b a"), (7, "absent"),
             (8, "tail tail")]
    got = lexical_search.ranked_documents(spark.createDataFrame([(*d, "own", 1) for d in docs], "doc_id bigint, text string, item_id string, n int"),
                                          spark.createDataFrame(items, "item_id int, text string"), block_chars=block)
    assert got.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items)


def test_nothing_to_find(spark):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in (([(1, "a")], "doc_id bigint, text string"),
                                                                            ([(1, "a")], "item_id bigint, text string")))
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_given_tables(spark, sf0001):
    docs, items = table(spark, sf0001, "documents"), table(spark, sf0001, "benchmark")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, lexical_search.ranked_documents(docs, items).collect()), key=repr) == plain_ranking(
        rows, [(r.item_id, r.text) for r in items.collect()])
