"""Document probabilities under a subword lattice that sums over all segmentations."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import FILE_ID, ROW_ID, identified, saved
from tidewater.llm.wordbytes import BASE, BASE_INVERSE, mix64, word_slices

MODEL_FILE = "piece_bpe_32k.model"
DISCOUNT = 0.75
FREQUENT_SHARE = 400_000
LATTICE_CELLS = 2_000_000
#: A separate value per byte, so that pieces of equal length hash apart.
PIECE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@dataclass
class Pieces:
    """Log probabilities of byte strings, by length and hash."""

    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Pieces:
        """Normalise weights; every single byte gets a little, so each word has a path."""
        full = {bytes([b]): 0.01 for b in range(256)}
        for piece, weight in weights.items():
            full[piece] = full.get(piece, 0.0) + weight
        total, by_length = sum(full.values()), {}
        for piece, weight in full.items():
            code = np.frombuffer(piece, np.uint8)
            up = np.cumprod(np.r_[np.uint64(1), np.full(len(code) - 1, BASE, np.uint64)])
            by_length.setdefault(len(piece), []).append(((PIECE_VALUES[code] * up).sum(dtype=np.uint64), np.log(weight / total)))
        return cls({n: (np.array([h for h, _ in sorted(rows)], np.uint64), np.array([p for _, p in sorted(rows)]))
                    for n, rows in sorted(by_length.items())})

    def log_marginals(self, words: list[bytes]) -> np.ndarray:
        """Natural log of the summed probability of all segmentations of each word.

        Words of one length are solved together by the forward recursion
        ``a[j] = logsum over pieces ending at j of a[j - len] + log p``.
        """
        out = np.zeros(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes[sizes > 0]).tolist():
            lengths = [n for n in self.tables if n <= size]
            same = np.flatnonzero(sizes == size)
            step = max(1, LATTICE_CELLS // (size * len(lengths)))
            for at in range(0, len(same), step):
                own = same[at:at + step]
                data = np.frombuffer(b"".join([words[i] for i in own]), np.uint8).reshape(len(own), size)
                out[own] = self._forward(data, lengths)
        return out

    def _forward(self, data: np.ndarray, lengths: list[int]) -> np.ndarray:
        rows, size = data.shape
        up = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE_INVERSE, np.uint64)])
        total = np.zeros((rows, size + 1), np.uint64)
        np.cumsum(PIECE_VALUES[data] * up[:size], axis=1, out=total[:, 1:])
        arcs = np.full((size + 1, len(lengths), rows), -np.inf)
        for k, n in enumerate(lengths):
            known, scores = self.tables[n]
            hashes = (total[:, n:] - total[:, :size + 1 - n]) * down[:size + 1 - n]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            arcs[n:, k] = np.where(known[place] == hashes, scores[place], -np.inf).T
        reach = np.full((size + 1, rows), -np.inf)
        reach[0] = 0.0
        back = np.array(lengths)
        for j in range(1, size + 1):
            some = int(np.searchsorted(back, j, "right"))
            paths = reach[j - back[:some]] + arcs[j, :some]
            best = paths.max(axis=0)
            reach[j] = best + np.log(np.exp(paths - best).sum(axis=0))
        return reach[size]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a batch with how often they occur in training texts."""
    for batch in batches:
        hashes, counts, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
        training = batch["_training"].to_numpy(zero_copy_only=False)
        for first, words in word_slices(batch["_text"]):
            own, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
            hashes.append(own)
            counts.append(np.bincount(which, training[first + words.row], len(own)).astype(np.int64))
            texts += [words.text(i) for i in at.tolist()]
        own, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        total = np.bincount(which, np.concatenate(counts), len(own)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(total),
                                          pa.array([texts[i] for i in at.tolist()], pa.binary())], ["word", "c", "bytes"])


def piece_weights(words: DataFrame, model: bytes) -> dict[bytes, float]:
    """How often the tokenizer's pieces occur in the distinct training words.

    The vocabulary is the tokenizer's; its file ranks pieces but has no
    probabilities, so these are counted over all words, each once.
    """
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(tokenizer.vocab_size(), np.int64)
        for batch in batches:
            found = tokenizer.encode([bytes(b).decode("utf-8", "replace") for b in batch["bytes"]], num_threads=1)
            if found:
                total += np.bincount(np.fromiter((i for ids in found for i in ids), np.int64), minlength=len(total))
        yield pd.DataFrame({"piece": np.flatnonzero(total), "n": total[total > 0]})

    counted = words.where("c > 0").select("bytes").mapInPandas(count, "piece int, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    weights: dict[bytes, float] = {}
    for piece, n in counted.collect():
        name = tokenizer.id_to_piece(piece)
        if not tokenizer.is_control(piece) and not tokenizer.is_unknown(piece):
            code = bytes([int(name[3:5], 16)]) if tokenizer.is_byte(piece) else name.replace("▁", " ").encode()
            weights[code] = weights.get(code, 0.0) + n
    return weights


def _score_words(shared: Broadcast, tokens: int, kinds: int):
    """Log10 of each word's smoothed count share and of its lattice probability."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            c = batch["c"].to_numpy(float)
            spelled = shared.value.log_marginals([b" " + bytes(b) for b in batch["bytes"]])
            rest = DISCOUNT * kinds / tokens if tokens else 1.0
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(c - DISCOUNT, 0) / max(tokens, 1))
            lattice = np.logaddexp(whole, np.log(rest) + spelled)
            yield pd.DataFrame({"word": batch["word"], "c": batch["c"],
                                "base": np.log10((c + 1) / (tokens + kinds + 1)), "score": lattice / np.log(10)})
    return score


def _score_texts(shared: Broadcast):
    """Add up the scores of frequent words; return the others for a join."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, base, lattice = shared.value
        for batch in batches:
            sums, rare = [np.empty((0, 4))], []
            for _, words in word_slices(batch["_text"]):
                place = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                found = known[place] == words.hash
                row, place = words.row[found], place[found]
                sums.append(np.stack([words.counts(), *[np.bincount(row, x[place], words.rows) for x in (seen, base, lattice)]], 1))
                left = words.hash[~found].view(np.int64)
                ends = np.searchsorted(words.row[~found], np.arange(words.rows + 1))
                rare += [left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            total = np.concatenate(sums)
            own = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1].astype(np.int64)),
                 pa.array(total[:, 2]), pa.array(total[:, 3]), pa.array(rare, pa.list_(pa.int64()))],
                [*own.schema.names, "_n", "_known", "_base", "_score", "_rare"])
    return score


def score_documents(docs: DataFrame, training: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every whole text under a lattice learned from the ``training`` rows.

    Words are lower-cased (A-Z), split at ASCII white space and followed by one
    end token per text.  A word's lattice has an arc for each piece of an existing
    subword vocabulary and, if training texts hold the word, one for the whole of
    it, with a discounted share of the counts; the discounts go to the pieces.  No
    piece crosses white space, so the sum over all segmentations of a text is the
    product of the sums for its words, and each distinct word is solved once.

    All words of all texts are counted.  Those with at least one token in
    ``FREQUENT_SHARE`` are at most that many; they are broadcast and added up while
    texts are read.  The rest meet their scores in a join, where no key is hot.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score``
    (add-one word counts) and ``score``.  NULL and blank texts have the end token
    only.  NULL conditions count as held out.  Without training rows only the
    pieces' spelling remains.
    """
    context = docs.sparkSession.sparkContext
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, MODEL_FILE), "rb") as file:
        model = file.read()
    rows = identified(docs, "scored-documents").select(
        FILE_ID, ROW_ID, "doc_id", F.coalesce(training, F.lit(False)).alias("_training"), F.col("text").alias("_text"))
    counted = saved(rows.select("_training", "_text").mapInArrow(_count_words, "word bigint, c bigint, bytes binary")
                    .groupBy("word").agg(F.sum("c").alias("c"), F.first("bytes").alias("bytes")), "word-counts")
    ends = rows.where("_training").count()
    tokens, kinds = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    tokens, kinds = tokens + ends, kinds + bool(ends)
    pieces = context.broadcast(Pieces.of(piece_weights(counted, model)))
    scored = saved(counted.mapInPandas(_score_words(pieces, tokens, kinds), "word bigint, c bigint, base double, score double"),
                   "word-scores")
    frequent = F.col("c") > tokens // FREQUENT_SHARE
    top = scored.where(frequent).toPandas()
    top["word"] = top["word"].to_numpy(np.int64).view(np.uint64)
    top = pd.concat([top.sort_values("word"), pd.DataFrame({"word": np.array([2**64 - 1], np.uint64), "c": [0], "base": [0.0], "score": [0.0]})])
    shared = context.broadcast((top["word"].to_numpy(np.uint64), (top["c"].to_numpy() > 0).astype(float),
                                top["base"].to_numpy(float), top["score"].to_numpy(float)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = saved(rows.mapInArrow(_score_texts(shared), (
        f"{FILE_ID} bigint, {ROW_ID} bigint, doc_id {id_type}, _training boolean, _n bigint, _known bigint, "
        "_base double, _score double, _rare array<bigint>")), "text-scores")
    rare = (read.select(FILE_ID, ROW_ID, F.explode("_rare").alias("word")).join(scored.where(~frequent), "word")
            .groupBy(F.col(FILE_ID).alias("_f"), F.col(ROW_ID).alias("_r"))
            .agg(F.count_if(F.col("c") > 0).alias("_rare_known"), F.sum("base").alias("_rare_base"), F.sum("score").alias("_rare_score")))
    none = F.lit(0)
    end = np.log10(max(ends, 1) / max(tokens, 1))
    return (read.drop("_rare").join(rare, (F.col(FILE_ID) == F.col("_f")) & (F.col(ROW_ID) == F.col("_r")), "left").select(
        "doc_id", (~F.col("_training")).alias("held_out"), (F.col("_n") + 1).alias("n_tokens"),
        (F.col("_known") + F.coalesce("_rare_known", none) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_rare_base", none) + float(np.log10((ends + 1) / (tokens + kinds + 1)))).alias("base_score"),
        (F.col("_score") + F.coalesce("_rare_score", none) + float(end)).alias("score")))


def document_scores(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents, learned from those whose id hashes to another remainder of 7 than 2."""
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, tokenizer_dir)
