"""Scoring texts with a subword language model that sums over all segmentations.

An existing vocabulary says which pieces a word may be made of.  The probability
of a word is the sum over every way to cut it into pieces, computed by a forward
recursion in log space; a text's is the product over its words and its end.  The
vocabulary's own scores only order its pieces: their probabilities are learned
from the training texts, as the expected number of times that each is used.

A corpus has far fewer distinct words than words, so the recursion runs once for
each distinct word.  Documents are dealt into blocks of bounded size, and each
block gets the counts and probabilities of just the words it has.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import held_out
from quarry.llm.shared import keep
from quarry.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write the space before a word
BLOCK_CHARS = 8_000_000
_NEVER = -math.inf


def load_pieces(path: str) -> list[str]:
    """The pieces of a vocabulary file, best score first, without control symbols."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k))]
    return [model.id_to_piece(k) for k in sorted(usable, key=lambda k: (-model.get_score(k), k))]


class Lattice:
    """Log-probabilities of pieces, reachable from every beginning of a piece."""

    def __init__(self, weights: dict[str, float], end: float = 1.0):
        total = math.fsum(weights.values()) + end
        self.end = math.log(end / total)
        self.pieces: dict[str, float] = {}
        for piece, weight in weights.items():
            for k in range(1, len(piece)):
                self.pieces.setdefault(piece[:k], _NEVER)
            self.pieces[piece] = math.log(weight / total)

    def _spelled(self, character: str) -> list[str]:
        return [f"<0x{b:02X}>" for b in character.encode("utf-8", "surrogatepass")]

    def edges(self, word: str) -> list[tuple[int, int, float]]:
        """(start, end, log-probability) of each piece in ``word``; characters without a piece are spelled in bytes."""
        pieces, n, found = self.pieces, len(word), []
        for i in range(n):
            j, weight = i + 1, pieces.get(word[i])
            if weight is None or weight == _NEVER:
                found.append((i, j, sum(pieces.get(b, -30.0) for b in self._spelled(word[i]))))
            while weight is not None:
                if weight != _NEVER:
                    found.append((i, j, weight))
                j += 1
                weight = pieces.get(word[i:j]) if j <= n else None
        return found

    def forward(self, n: int, edges: list[tuple[int, int, float]]) -> list[float]:
        """Log-probability of each beginning of a word, over all its segmentations."""
        sums = [0.0] + [_NEVER] * n
        for i, j, weight in edges:
            new, old = sums[i] + weight, sums[j]
            sums[j] = new if old == _NEVER else max(new, old) + math.log1p(math.exp(-abs(new - old)))
        return sums

    def log_probability(self, word: str) -> float:
        word = SPACE + word
        return self.forward(len(word), self.edges(word))[-1]

    def used(self, word: str, times: float, into: Counter) -> None:
        """Add the expected number of times that ``times`` such words use each piece."""
        word = SPACE + word
        n, edges = len(word), self.edges(word)
        before = self.forward(n, edges)
        after = self.forward(n, [(n - j, n - i, w) for i, j, w in reversed(edges)])
        for i, j, weight in edges:
            share = times * math.exp(before[i] + weight + after[n - j] - before[n])
            piece = word[i:j]
            for part in [piece] if self.pieces.get(piece, _NEVER) != _NEVER else self._spelled(piece):
                into[part] += share


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def fit_lattice(vocabulary: DataFrame, pieces: list[str], ends: int, least: float = 0.01) -> Lattice:
    """Piece probabilities from ``vocabulary``, the (word, n) of all training texts, and their number ``ends``.

    Pieces start out with weights that fall as their rank grows.  ``least`` is
    added to what each is used, so that none becomes impossible.
    """
    spark = vocabulary.sparkSession
    start = spark.sparkContext.broadcast(Lattice({p: 1 / k for k, p in enumerate(pieces, 2)}))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start.value.used(word.decode("utf-8", "surrogatepass"), n, used)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used.keys(), pa.string()), "used": pa.array(used.values(), pa.float64())})

    found = vocabulary.where("n > 0").mapInArrow(expect, "piece string, used double").groupBy("piece").agg(F.sum("used").alias("used"))
    used = {r["piece"]: r["used"] for r in found.collect()}  # no more rows than the vocabulary has pieces
    return Lattice({p: used.get(p, 0.0) + least for p in pieces}, ends + least)


def score_texts(docs: DataFrame, training: Column, pieces: list[str], doc_id: str = "doc_id", text: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every whole text with a model learned from the rows where ``training`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words and one end for each text.  ``base_score`` is the log10
    probability under word counts with one added, ``score`` that of the subword
    lattice.  A null text is an empty one, which has only its end.  Repeated rows
    count, and are returned, as often as they occur.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.length("text")).alias("chars"), F.count_if("training").alias("ends")).first()
    blocks, ends = max(1, -(-(size["chars"] or 0) // block_chars)), size["ends"]
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")

    def count(table: pa.Table) -> pa.Table:
        words: Counter = Counter()
        for value, learn in zip(table["text"], table["training"].to_pylist()):
            if learn:
                words.update(_words(value.as_py()))
            else:
                words.update(dict.fromkeys(_words(value.as_py()), 0))
        block = table["block"][0].as_py() if len(table) else 0
        return pa.table({"block": pa.array([block] * len(words), pa.int32()), "word": pa.array(words.keys(), pa.binary()), "n": pa.array(words.values(), pa.int64())})

    by_block = rows.applyInArrow(count, "block int, word binary, n long")
    # Each word keeps the numbers of its blocks, so that its weight gets there without a join.
    vocabulary = keep(by_block.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")))
    totals = vocabulary.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = (totals["n"] or 0) + ends, totals["distinct"] + (ends > 0)
    lattice = fit_lattice(vocabulary.select("word", "n"), pieces, ends)
    shared = spark.sparkContext.broadcast(lattice)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [shared.value.log_probability(w.decode("utf-8", "surrogatepass")) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64())], names=["word", "n", "blocks", "weight"])

    weighed = vocabulary.mapInArrow(weigh, "word binary, n long, blocks array<int>, weight double")
    slices = weighed.select(F.explode("blocks").alias("block"), "word", "n", "weight")
    every, end_known = math.log10(tokens + distinct + 1), ends > 0
    end_base, end_score = math.log10(ends + 1) - every, lattice.end / math.log(10)

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = {w: k for k, w in enumerate(words["word"].to_pylist())}
        n, weight = words["n"].to_numpy(), words["weight"].to_numpy() / math.log(10)
        base = np.log10(n + 1.0) - every
        out = []
        for value in texts["text"]:
            found = _words(value.as_py())
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            out.append((len(at) + 1, int((n[at] > 0).sum()) + end_known, base[at].sum() + end_base, weight[at].sum() + end_score))
        columns = list(zip(*out)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        n_tokens, n_known, base_score, scores = (pa.array(c, k) for c, k in zip(columns, kinds))
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": pa.array([tokens] * len(out), pa.int64()), "base_score": base_score, "score": scores})

    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.cogroup(slices.groupBy("block")).applyInArrow(score, schema)


def text_score_report(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is never learned from.

    ``model`` is a vocabulary file; by default the 32k one in the folder that
    TOKENIZER_DIR names.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    scored = score_texts(docs, ~held_out(F.col("doc_id"), 7), pieces)
    return scored.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), *scored.columns[1:])
