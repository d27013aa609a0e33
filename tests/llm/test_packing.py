"""Packing: whole documents, exact token ids, gapless sequences, and about as few of them as possible."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing

SIZE = 64


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


def test_every_id_has_one_place(spark, tokenizer):
    texts = [None, "", " \n ", "It's one two-three, FOUR 1234!", "\x01 a\x01b \x01", "Straße ÉTÉ İstanbul ẖ H̱ ﬁ 漢字かな交じり文 Σας ΣΑΣ", "a\x85b\xa0c d\x1ce",
             "<|endoftext|> x", "word " * 500, "x" * 3000, *(f"some words {i} " * (i % 9) for i in range(60))]
    docs = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    df = spark.createDataFrame([(*d, "own", 5) for d in docs], "doc_id bigint, text string, piece string, start int")
    rows = packing.packed_documents(df, size=SIZE).collect()
    tokenizer.encode_special_tokens = True
    want = Counter()
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((doc, at // SIZE, at, len(ids[at:at + SIZE]), zlib.crc32(np.array(ids[at:at + SIZE], "<u4").tobytes()))
                    for at in range(0, len(ids), SIZE))
    assert Counter(tuple(r)[:5] for r in rows) == want
    end = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= SIZE
    assert len(end) <= -(-sum(end.values()) // SIZE) + 1


def test_words_with_accents_get_the_ids_of_the_whole_text(tokenizer, monkeypatch):
    """Words of Latin letters are found from their runs, all words as the tokenizer would."""
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    encoded, ids = [], tokens._ids
    monkeypatch.setattr(tokens, "_ids", lambda text: encoded.append(text) or ids(text))
    tokens.encode(["Größe, naïve Señor... cañón"])
    assert set(encoded) <= {"", packing.BREAK}

    rng = random.Random(5)
    # Made-up words of letters that change with case or with an accent after them
    texts = [" ".join("".join(rng.choices("aJjHhTeEßÿÀéÉ÷×ø'.,7\u030c\u0331\u0301ΣσİI" if i % 2 else "aJeEßÿàéÉ÷×ø'.,7", k=rng.randint(1, 6)))
                      for _ in range(40)) for i in range(60)]
    tokenizer.encode_special_tokens = True
    assert tokens.encode(texts) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_no_documents_need_no_sequences(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_evolution_keeps_all_pieces_and_never_gets_worse():
    rng = random.Random(3)
    lengths = Counter(rng.randint(500, 1100) for _ in range(3000))
    first = packing.best_fit(Counter(), dict(lengths), 2048)
    plans = packing.evolve([], lengths, 2048, "seed")
    for plan in plans:
        held = Counter()
        for pattern, count in plan.items():
            assert sum(pattern) <= 2048
            for length in pattern:
                held[length] += count
        assert held == lengths
    assert sum(plans[0].values()) <= sum(first.values())
    assert packing.evolve([], lengths, 2048, "seed") == plans
