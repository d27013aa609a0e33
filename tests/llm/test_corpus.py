"""Corpus operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (decontamination, html_text, language_model, mixing, personal_data, quality_model,
                           quality_rules, secrets, sharding, similarity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, n_words string"
WORDS = [f"w{i:03d}" for i in range(400)]
BASE = " ".join(WORDS[:120])


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, NULLs, blanks, one very long text and columns with clashing names."""
    texts = [BASE, BASE, BASE.replace("w060", "other"), BASE.upper(), " ".join(WORDS[120:200]), " ".join(WORDS[200:300]),
             None, "", " \n\t ", "one two", "one two", "a " * 30_000, "x" * 100_000, " ".join(WORDS[300:390]) + " €é"]
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "c"][i % 4], len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "lost id", "en", "a", 7, "own", "own")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(14)] + [(None, 1, 0), (3, None, 0)], "doc_id bigint, quality int, toxic int")


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_shards_are_gapless_and_new_shards_only_take(docs, empty):
    rows = sharding.document_shards(docs).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert sharding.document_shards(empty).count() == 0


def test_weighted_shards_get_their_share(spark):
    shares = sharding.assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), weights=[1, 3]).groupBy("shard").count()
    assert dict(map(tuple, shares.collect()))[1] == pytest.approx(15_000, rel=0.03)


def test_targets_fill_up_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), ("c", 890, 1), (None, 0, 1)], "source string, source_size bigint, n_docs bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 300.0, "c": pytest.approx(670.0), None: 0.0}


def test_rates_solve_all_constraints_together(spark):
    """Against plain coordinate ascent: one multiplier after the other is solved by bisection."""
    words = np.array([[100, 400, 0], [300, 50, 650], [10, 0, 0], [0, 500, 500]])
    targets, most, slack = np.array([900.0, 700.0, 30.0, 880.0]), 3, mixing.SLACK
    rows = [(s, float(t), [c for c in range(3) if w[c]], [int(n) for n in w if n]) for s, t, w in zip(["a", "b", None, "c"], targets, words)]
    sources = spark.createDataFrame(rows, "source string, target double, classes array<int>, words array<bigint>")
    found = {(r.source, r["class"]): r.rate for r in mixing.balanced_rates(sources).collect()}

    def solve(excess):
        low, high = -20.0, 20.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if excess(middle) < 0 else (low, middle)
        return low

    own, tilt, aims = np.zeros(4), np.zeros(3), words.sum(axis=0)
    for _ in range(400):
        for i in range(4):
            own[i] = solve(lambda x: (words[i] * np.minimum(most, np.exp(x + tilt))).sum() - targets[i] * (1 - 1e-12))
        for c in range(3):
            tilt[c] = solve(lambda x: (words[:, c] * np.minimum(most, np.exp(own + x))).sum() + slack * aims[c] * x - aims[c])
    want = np.minimum(most, np.exp(own[:, None] + tilt))
    assert len(found) == (words > 0).sum()
    for i, source in enumerate(["a", "b", None, "c"]):
        assert sum(words[i, c] * found[source, c] for c in range(3) if words[i, c]) == pytest.approx(targets[i])
        assert [found[source, c] for c in range(3) if words[i, c]] == pytest.approx([want[i, c] for c in range(3) if words[i, c]], rel=1e-4)
    assert len({round(found["b", c], 3) for c in range(3)}) == 3


def test_rates_settle_with_rare_classes(spark, monkeypatch):
    """One class holds a millionth of the words, another only full sources."""
    rows = [("a", 3e6, [1, 9], [3, 999_997]), ("b", 1e6, [2, 9], [1, 2_999_999]), ("c", 6e5, [3], [200_000])]
    steps, plain = [], mixing._derivatives
    monkeypatch.setattr(mixing, "_derivatives", lambda *a: steps.append(0) or plain(*a))
    sources = spark.createDataFrame(rows, "source string, target double, classes array<int>, words array<bigint>")
    found = {(r.source, r["class"]): r.rate for r in mixing.balanced_rates(sources).collect()}
    assert len(steps) < 30
    assert found["a", 9] == pytest.approx(3) and found["c", 3] == pytest.approx(3)
    assert found["b", 2] + 2_999_999 * found["b", 9] == pytest.approx(1e6)


def test_mix_keeps_lengths_and_odd_rows(spark, docs):
    short, long = " ".join(["w"] * 12), " ".join(["w"] * 100)
    rows = [(i, short if i % 10 else long, "en", "a", 0, "", "") for i in range(1000)] + [(1000 + i, long if i % 10 else short, "en", "b", 0, "", "") for i in range(300)]
    found = mixing.mix(mixing.identified(spark.createDataFrame(rows, SCHEMA))).toPandas()
    for size, own in found.groupby("size"):
        assert own.taken.sum() == pytest.approx(own["size"].sum(), rel=0.03)
    assert found.groupby("target").rate.nunique().tolist() == [2, 2]
    odd = mixing.mixed_words(docs).collect()
    assert len(odd) == docs.count()
    assert all(r.copies == 1 and r.taken == 0 for r in odd if r.size == 0)


def test_mix_meets_targets_and_repeats(spark, empty):
    rows = [(i, " ".join(["w"] * (i * 7 % 90 + 1)), "en", "abc"[i % 3], 0, "", "") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixed_words(docs).toPandas()
    assert (found.taken <= 3 * found["size"]).all()
    for _, own in found.groupby("target"):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.01)
    again = mixing.mixed_words(docs.repartition(7)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mixing.mixed_words(empty).count() == 0


def test_counts_behind_quality_rules(docs, labels, empty):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect() if r.doc_id is not None}
    for r in docs.where("doc_id is not null").collect():
        words = re.findall("[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        own = found[r.doc_id]
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(words), len("".join(words)), len(covered))
        assert own.base_failed == (len(words) < 10 or 5 * len(covered) > len(words)) and not (own.base_failed and own.kept)
    assert quality_rules.quality_verdicts(empty, labels.limit(0)).count() == 0


def test_binomial_tail_is_exact(spark):
    found = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("bigint"), F.lit(200).cast("bigint"), 0.05)).first()[0]
    assert found == pytest.approx(sum(math.comb(200, k) * 0.05**k * 0.95**(200 - k) for k in range(4)))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, empty, width, percent):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    sets, group = {r.doc_id: shingles(r.text, width) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = similarity.document_groups(docs.where("doc_id is not null"), width, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert similarity.document_groups(empty).count() == 0


def test_similar_groups_near_the_threshold(spark):
    """Many texts that share passages, with overlaps on both sides of the threshold."""
    draw = random.Random(5)
    passages = [[f"p{k}x{i}" for i in range(60)] for k in range(4)]
    rows = []
    for i in range(160):
        words = [*passages[i % 4], *[f"g{i % 20}y{j}" for j in range(draw.randint(40, 60))]]
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = f"own{draw.random()}"
        rows.append((i, " ".join(words)))
    sets, group = {i: shingles(t, 4) for i, t in rows}, {i: i for i, _ in rows}
    for a in range(160):
        for b in range(a + 1, 160):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert 20 < len(set(group.values())) < 160
    found = similarity.document_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_benchmark_windows_and_removal(spark, docs, empty):
    items = spark.createDataFrame([(7, " ".join(WORDS[10:30])), (8, "one, TWO"), (9, None), (None, "w350")], "item_id bigint, text string")
    for chars in (1, 1 << 20):
        found = {r.doc_id: r for r in decontamination.marked(docs, items, block_chars=chars).collect()}
        assert (len(found[0]["_hits"]), found[0]["_items"], found[9]["_items"]) == (20, ["7"], ["8"])
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()}.isdisjoint({0, 1, 2, 3, 9, 10})
    spans = {r.doc_id: r.text for r in decontamination.clean_documents(docs, items, "spans").collect()}
    assert "w010" not in spans[0] and "w009" in spans[0] and spans[6] is None
    assert decontamination.benchmark_overlap(empty, items.limit(0)).count() == 0


def test_lattice_sums_over_segmentations():
    pieces = language_model.Pieces.of({b" a": 4, b"b": 3, b" ab": 2, b"bb": 1})
    total = 10 + 256 * 0.01
    p = {b" a": 4 / total, b"b": 3.01 / total, b" ab": 2 / total, b"bb": 1 / total, b" ": 0.01 / total, b"a": 0.01 / total}
    ways = [(b" a", b"b", b"b"), (b" a", b"bb"), (b" ab", b"b"), (b" ", b"a", b"b", b"b"), (b" ", b"a", b"bb")]
    assert pieces.log_marginals([b" abb"])[0] == pytest.approx(math.log(sum(math.prod(p[x] for x in way) for way in ways)))


def test_document_scores(docs, empty):
    rows = language_model.document_scores(docs).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (6, 7, 8)} == {1}
    assert language_model.document_scores(empty).count() == 0


def test_quality_model_learns_interactions(docs, labels, empty):
    import numpy as np
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.AdditiveModel(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    rows = quality_model.document_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.document_quality(empty, labels).count() == 0


def test_personal_data_patterns(spark):
    # Invented addresses and numbers.
    text = "Mail x.y+1@mail.example.com or +1 (988) 555-2485, host 10.0.0.300 and 10.0.0.30; card 4111 1111 1111 1111."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "x.y+1@mail.example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    assert {r.doc_id: r.n_email for r in personal_data.document_personal_data(docs).collect()} == {1: 1, 2: 0, 3: 0}


def test_page_text_without_template(spark):
    # Invented pages of one site; the greeting is its template, in no element named for it.
    page = "<div><b>Welcome</b> to us</div><div><p>Story {} &amp; more<p>End<script>var a='<p>';</script></div><div class='ad'>Buy"
    rows = [(i, f"http://site.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "", "")]
    found = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert "Welcome" not in found[0] and "Story 0 & more" in found[0] and "Buy" not in found[0] and found[7] == found[8] == ""


def test_secret_scan_removes_false_positives(spark):
    # Invented credentials among long ordinary words.
    real = [(i, f"the token = \"{i * 7919 + 10**39:040x}\" ends", "a") for i in range(40)]
    false = [(100 + i, f"the internationalisation{'abcdefghij'[i % 10]} of things", "a") for i in range(40)]
    docs = spark.createDataFrame([*real, *false, (999, None, None)], "doc_id bigint, text string, source string")
    judged = secrets.candidates(docs).where("doc_id % 2 = 0").select("doc_id", "start", (F.col("doc_id") < 100).alias("is_secret"))
    found = secrets.scan_secrets(docs, judged).collect()
    assert {r.doc_id for r in found} == set(range(40)) and {r.start for r in found} == {13}


def test_pipeline_keeps_columns(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"] and found.count() > 0


def test_short_and_wide_values_are_candidates(spark):
    # Credentials made up for the test.
    cases = {"password = \"hunter2!\" ok": ["hunter2!"], "DB_PASS=Tr0ub4dor&3 x": ["Tr0ub4dor&3"], "{'pwd': 'a#b$c%d^e'}": ["a#b$c%d^e"],
             "some_long_secret_name='it\"s 4 words'": ["some_long_secret_name", "it\"s 4 words"], "size = \"small\" and 12:30": [],
             "é😀 key := p@ss, token=\"a b=0123456789abcdefXY\"": ["p@ss", "a", "0123456789abcdefXY"], "password = \"\"": []}
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(cases)], "doc_id bigint, text string, source string")
    rows = secrets.candidates(docs).orderBy("doc_id", "start").collect()
    for i, (text, values) in enumerate(cases.items()):
        own = [r for r in rows if r.doc_id == i]
        assert [r.value for r in own] == values and all(text[r.start:].startswith(r.value) for r in own)


def test_distinct_documents_of_built_rows(spark, docs):
    rows = docs.where("doc_id < 6")
    assert {r.doc_id for r in similarity.distinct_documents(rows).collect()} == {0, 4, 5}
    assert {r.doc_id for r in similarity.distinct_documents(rows.unionByName(docs.where("doc_id = 9"))).collect()} == {0, 4, 5, 9}


def test_long_unseen_words_keep_their_probability():
    import pandas as pd
    from types import SimpleNamespace
    pieces = language_model.Pieces.of({b" a": 4, b"b": 3})
    words = [b"x" * 300, b"x" * 3000]
    batch = pd.DataFrame({"word": [1, 2], "c": [0, 0], "bytes": words})
    found = next(language_model._score_words(SimpleNamespace(value=pieces), 100, 10)(iter([batch]))).score
    share = math.log10(0.01 / (7 + 256 * 0.01))
    assert found.tolist() == pytest.approx([math.log10(0.075) + (len(w) + 1) * share for w in words])


@pytest.mark.parametrize("page", [
    "<div class='wrapper has-sidebar'><article><p>Story</article><div class=sidebar>Links</div></div>",
    "<article class='post comments-open'><p>Story<div class=comments><article class=comment>Nice</article></div></article>",
    "<form id=page><main><div class='has-sidebar'><article>Story<form>Your name</form></article></div></main></form>",
    "<p>Story</p><form>Your name</form><div class=ad>Buy</div>"])
def test_names_do_not_drop_the_article(page):
    assert html_text.main_text(page, set()) == "Story"


def test_template_needs_as_many_pages_on_a_large_site(spark):
    # Invented pages of one site; less than one in a hundred share a block.
    rows = [(i, f"http://site.example/{i}", f"<div>Story {i}</div>" + "<div>Join us</div>" * (i < 6)) for i in range(700)]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(700)}


STORY = "A long story that people came for, told in full."


@pytest.mark.parametrize("page", [
    f"<form id=aspnet><div>{STORY}</div><div class=footer>Imprint</div></form>",
    f"<div class='wrapper has-sidebar'><div>{STORY}</div><div class='sidebar'>More</div></div>",
    f"<div class='header'>Our site</div><p>{STORY}</p><div id=site-footer>Imprint</div><div role=navigation>Home</div>",
    f"<article><section class='market-share'>{STORY}</section><div class='share-buttons'>Post it</div></article>"])
def test_only_whole_names_of_parts_are_skipped(page):
    assert html_text.main_text(page, set()) == STORY


def test_deep_pages_take_little_time():
    assert html_text.main_text("<div>" * 20_000 + "Story" + "</span></p>" * 20_000, set()) == "Story"


def test_odd_numbers_and_texts_without_spaces_are_searched():
    text = "0" * 5000 + "1.2.3.4 " + "漢字" * 50_000 + " a@b.example"
    field = personal_data.Field({}, np.log(np.full(5, 0.2)), np.zeros((5, 5)), np.zeros((5, 5)))
    base, more = personal_data.find_personal_data(text, field)
    assert [(k, text[a:b][-9:]) for k, a, b in base] == [("email", "b.example"), ("ip", "01.2.3.4"[-9:].rjust(9, "0"))] and not more


def test_field_finds_numbers_written_without_their_prefix(spark, empty):
    """Made-up phone numbers; some repeat without the ``+`` that the pattern needs, among numbers of other forms."""
    rng = random.Random(5)
    rows, hidden = [], {}
    for i in range(400):
        area, last = rng.randrange(200, 999), rng.randrange(1000, 9999)
        text = f"order {rng.randrange(10**5)} of 2024-0{rng.randrange(1, 9)}-11: call +1 ({area}) 555-{last} now"
        if i % 8 == 0:
            text += f", item {rng.randrange(10**4)}; or again "
            hidden[i] = f"phone:{len(text)}:{len(text) + 14}"
            text += f"({area}) 555-{last} later"
        rows.append((i, text, None, None, 0, None, None))
    found = {r.doc_id: r for r in personal_data.document_personal_data(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert all(r.n_phone == 1 and r.n_email + r.n_ip + r.n_card == 0 for r in found.values())
    assert all(len(r.spans.split(",")) == 1 for i, r in found.items() if i not in hidden)
    assert sum(span in found[i].spans.split(",") for i, span in hidden.items()) >= 0.9 * len(hidden)
    assert personal_data.document_personal_data(empty).count() == 0
