"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match starts at the start of a run of digits: a later start would have to end the same way.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A match starts after white space only, so that time grows with the text where nothing has a digit.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: What a span that the field adds must look like at least, beside being valid.
FORMS = {"email": re.compile("@"), "ip": re.compile(rf"\A{IP.pattern}\Z"), "card": re.compile(r"\A[0-9 .-]+\Z"),
         "phone": re.compile(r"\A[+(0-9][ ()./0-9-]+\Z")}
RUNS = re.compile(r"[0-9]+|[^\W\d_]+")
EDGES = " \t\n,;:.!?\"'<>[]{}"
#: Token shapes share this many hash buckets, so their counts have a bound however many shapes a corpus has.
SHAPES = 1 << 16
#: Numbers whose last digits agree are taken for one number, written with or without its prefix.
LAST_DIGITS = 7
CERTAIN = 0.9
SETTLED = 1e-3


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@``: time grows with the text, however long its runs of letters."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Valid matches of the four patterns, by kind and start; failing matches are dropped whole."""
    found = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def _shape(word: str) -> int:
    """The bucket of the token's form: its signs, the lengths of its numbers and the places of its letters."""
    form = RUNS.sub(lambda r: f"d{min(len(r[0]), 20)}" if r[0][0].isdecimal() else "a", word)
    return zlib.crc32(form.encode("utf-8", "replace")) % SHAPES


def _key(word: str) -> str:
    """Equal for similar tokens: the name before an ``@``, the last digits of a number, or all letters and digits.

    Short numbers say little, so they are similar only with the same signs.
    """
    name, at, _ = word.partition("@")
    own = "".join(RUNS.findall((name if at and name else word).lower()))
    if own.isdecimal():
        return own[-LAST_DIGITS:] if len(own) >= LAST_DIGITS else word
    return own or word


@dataclass
class Tokens:
    """The tokens of one text with a digit or an ``@``: trimmed places, shapes, keys and pattern labels."""

    places: list[tuple[int, int]]
    shapes: list[int]
    keys: list[str]
    labels: np.ndarray
    next_to: np.ndarray

    @classmethod
    def of(cls, text: str, spans: list[tuple[str, int, int]]) -> Tokens:
        places, shapes, keys = [], [], []
        for m in TOKEN.finditer(text):
            raw = m[0]
            start = m.start() + len(raw) - len(raw.lstrip(EDGES))
            end = m.start() + len(raw.rstrip(EDGES))
            if start < end:
                word = text[start:end]
                places.append((start, end))
                shapes.append(_shape(word))
                keys.append(_key(word))
        labels = np.zeros(len(places), np.int64)
        ordered, first = sorted((a, b, KINDS.index(k) + 1) for k, a, b in spans), 0
        for i, (start, end) in enumerate(places):
            while first < len(ordered) and ordered[first][1] <= start:
                first += 1
            if first < len(ordered) and ordered[first][0] < end:
                labels[i] = ordered[first][2]
        gaps = np.array([b[0] - a[1] for a, b in zip(places, places[1:])], np.int64)
        return cls(places, shapes, keys, labels, np.flatnonzero(gaps <= 2))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Skip edges: each token and the last similar one before it."""
        last: dict[str, int] = {}
        pairs = []
        for i, key in enumerate(self.keys):
            if key in last:
                pairs.append((last[key], i))
            last[key] = i
        edges = np.array(pairs, np.int64).reshape(-1, 2)
        return edges[:, 0], edges[:, 1]


@dataclass
class Field:
    """Log potentials: of each token shape, of neighbours and of repeated tokens."""

    shapes: dict[int, np.ndarray]
    other: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> Field:
        """Estimate each potential from its own counts (piecewise training), smoothed."""
        size = len(LABELS)
        pairs = {"next": np.full((size, size), 0.5), "again": np.full((size, size), 0.5)}
        shapes: dict[int, np.ndarray] = {}
        total = np.full(size, 0.5)
        for part, shape, label, n in counts[["part", "shape", "label", "n"]].itertuples(index=False):
            if part == "shape":
                shapes.setdefault(shape, np.zeros(size))[label] += n
                total[label] += n
            else:
                pairs[part][label // size, label % size] += n
        share = total / total.sum()
        log = {k: np.log(v / v.sum()) - np.log(v.sum(1) / v.sum())[:, None] - np.log(v.sum(0) / v.sum()) for k, v in pairs.items()}
        return cls({s: np.log((c + share) / (c.sum() + 1)) for s, c in shapes.items()}, np.log(share), log["next"], log["again"])

    def beliefs(self, tokens: Tokens) -> np.ndarray:
        """Label chances of every token after loopy message passing over neighbour and skip edges.

        Messages move by ever smaller steps until they settle.
        """
        own = np.array([self.shapes.get(s, self.other) for s in tokens.shapes])
        known = tokens.labels > 0
        own[known] = -50.0
        own[known, tokens.labels[known]] = 0.0
        old, new = tokens.repeats()
        source, target = np.r_[tokens.next_to, old], np.r_[tokens.next_to + 1, new]
        link = np.concatenate([np.broadcast_to(p, (n, *p.shape)) for p, n in
                               ((self.neighbours, len(tokens.next_to)), (self.repeats, len(old)))])
        start, end = np.r_[source, target], np.r_[target, source]
        link = np.concatenate([link, link.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(source)) + len(source), np.arange(len(source))]
        message, total = np.zeros((len(start), len(LABELS))), own
        step, change = 0.5, np.inf
        while len(start) and step * change > SETTLED:
            sent = np.logaddexp.reduce((total[start] - message[back])[:, :, None] + link, axis=1)
            moved = sent - sent.max(axis=1, keepdims=True) - message
            message, change, step = message + step * moved, np.abs(moved).max(), 0.95 * step
            total = own.copy()
            np.add.at(total, end, message)
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count labels by shape, neighbour and repeat.

    A token without a match that is similar to a matched one may be what the
    patterns miss.  Its label is unknown, so it teaches the field nothing.
    """
    size = len(LABELS)
    for batch in batches:
        counts: dict[tuple[str, int, int], int] = {}
        for text in batch["text"]:
            tokens = Tokens.of(text, pattern_spans(text))
            labels = tokens.labels
            matched = {k for k, x in zip(tokens.keys, labels) if x}
            sure = np.array([x > 0 or k not in matched for k, x in zip(tokens.keys, labels)], bool)
            old, new = tokens.repeats()
            both = sure[old] & sure[new]
            old, new = old[both], new[both]
            nxt = tokens.next_to[sure[tokens.next_to] & sure[tokens.next_to + 1]]
            for entry in (*(("shape", s, x) for s, x, known in zip(tokens.shapes, labels.tolist(), sure) if known),
                          *(("next", 0, x) for x in (labels[nxt] * size + labels[nxt + 1]).tolist()),
                          *(("again", 0, x) for x in (labels[old] * size + labels[new]).tolist())):
                counts[entry] = counts.get(entry, 0) + 1
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["part", "shape", "label", "n"])


def learn_field(docs: DataFrame) -> Field:
    """Potentials from all texts, with the patterns' matches as labels.

    Counts are added up in Spark; the driver sees at most one for each label of each of the ``SHAPES`` buckets.
    """
    counts = (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(_count, "part string, shape int, label int, n bigint")
              .groupBy("part", "shape", "label").agg(F.sum("n").alias("n")))
    return Field.of(counts.toPandas())


def find_personal_data(text: str, field: Field) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern matches, and runs of other tokens that the field is certain of and that are valid."""
    base = pattern_spans(text)
    tokens = Tokens.of(text, base)
    more: list[tuple[str, int, int]] = []
    if len(tokens.places) and (tokens.labels == 0).any():
        chance = field.beliefs(tokens)
        label = np.where((chance.max(axis=1) >= CERTAIN) & (tokens.labels == 0), chance.argmax(axis=1), 0)
        near, i = set(tokens.next_to.tolist()), 0
        while i < len(label):
            last = i
            while label[i] and last in near and last + 1 < len(label) and label[last + 1] == label[i]:
                last += 1
            if label[i]:
                kind, start, end = LABELS[label[i]], tokens.places[i][0], tokens.places[last][1]
                found = text[start:end]
                if FORMS[kind].search(found) and valid(kind, found):
                    more.append((kind, start, end))
            i = last + 1
    return base, more


def _digest(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def _find(shared: Broadcast):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, more = find_personal_data(text, shared.value) if text else ([], [])
                kinds = [k for k, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS), _digest(base), _digest(base + more)))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], found], axis=1)
    return find


def document_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text.

    Counts of the patterns' valid matches, ``base_sha256`` over them, and
    ``spans``: ``kind:start:end`` in code points for these and for what the field
    adds.  The field labels tokens with digits or an ``@``; neighbours, and distant
    tokens that are similar, such as one number with and without its prefix, pull each other's labels together.
    NULL and empty texts have no spans; repeated rows are each reported.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_field(docs))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return (docs.select("doc_id", "text").mapInPandas(_find(shared), f"doc_id {id_type}, {counts}, base string, spans string")
            .select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans"))
