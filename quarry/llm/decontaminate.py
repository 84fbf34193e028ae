"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when common passages cover most
of the item, in whatever order they stand.  Shared runs of a few words tell
which items a document may hold.  Tiling then takes the longest passage that
document and item have in common, marks its words on both sides, and goes on
with the longest of what is left, found by hashes that run along both texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import keep
from quarry.sources.tables import read_table

WORD = re.compile(r"\w+")
LEAST_TILE = 5
COVERAGE = 0.5
#: Bits of the filter that every worker gets, whatever the size of the benchmark.
FILTER_BITS = 1 << 24

_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def _running_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` ids; sums of powers, shifted to a common exponent by doubling."""
    out, span, total = np.zeros(len(ids) - length + 1, np.uint64), 1, 0
    window = ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) ^ ids.astype(np.uint64) >> np.uint64(7)
    power = _BASE
    while length:
        if length & 1:
            out = out * power + window[total : total + len(out)]
            total += span
        length >>= 1
        if length:
            window = window[:-span] * power + window[span:]
            power, span = power * power, span * 2
    return out


def _longest(free: np.ndarray) -> int:
    """Length of the longest stretch of true values."""
    edges = np.flatnonzero(np.diff(free.astype(np.int8), prepend=0, append=0))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def tile(text: np.ndarray, item: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in text, start in item, length), longest first.

    Negative ids stand for words that can't match.  Of passages of equal length
    the first in the item, then in the text, is taken.
    """
    text, item = text.copy(), item.copy()
    tiles, length = [], min(_longest(text >= 0), _longest(item >= 0))
    while length >= least:
        ours, theirs = _running_hashes(item, length), _running_hashes(text, length)
        places: dict[int, list[int]] = {}
        for j in np.flatnonzero(np.isin(theirs, ours)).tolist():
            places.setdefault(int(theirs[j]), []).append(j)
        for i in np.flatnonzero(np.isin(ours, theirs)).tolist() if places else ():
            for j in places[int(ours[i])]:
                if (item[i : i + length] == text[j : j + length]).all() and (item[i : i + length] >= 0).all():
                    tiles.append((j, i, length))
                    text[j : j + length], item[i : i + length] = -1, -2
                    break
        length = min(length - 1, _longest(item >= 0))
    return tiles


class _Codes(dict):
    """A number for each word, the same in every process."""

    def __missing__(self, word: str) -> int:
        if len(self) > 50_000:  # every worker process keeps this for good
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1
        return code


_CODES = _Codes()


def _word_codes(text: str | None) -> np.ndarray:
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words))


def _runs(codes: np.ndarray, least: int) -> np.ndarray:
    return _running_hashes(codes, least).view(np.int64) if len(codes) >= least else np.empty(0, np.int64)


def _bits(runs: DataFrame) -> np.ndarray:
    """A filter of fixed size for ``run``: where its bit isn't set, a run is in no item."""
    place = F.col("run").bitwiseAND(FILTER_BITS - 1)
    words = runs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _shared_parts(codes: np.ndarray, bits: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of a text under runs that pass the filter, parted by -1, and these runs."""
    runs = _runs(codes, least)
    place = runs & FILTER_BITS - 1
    at = np.flatnonzero(bits[place >> 6] >> (place & 63) & 1)
    if not len(at):
        return at, at
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[at] += 1
    edges[at + least] -= 1
    under = np.flatnonzero(np.cumsum(edges)[:-1])
    gaps = np.flatnonzero(np.diff(under) > 1) + 1
    return np.insert(codes[under], gaps, -1), np.unique(runs[at])


def _compare(text: np.ndarray, item: np.ndarray, least: int, coverage: float) -> tuple[float, int, int] | None:
    """Coverage, tiles and the longest of them, where a text covers enough of an item."""
    covered = np.zeros(len(item) + 1, np.int64)  # no tiling covers more than the shared runs do
    places = np.flatnonzero(np.isin(_runs(item, least), _runs(text, least)))
    covered[places] += 1
    covered[places + least] -= 1
    shared = np.cumsum(covered)[:-1] > 0
    if shared.sum() < coverage * len(item):
        return None
    tiles = tile(text, np.where(shared, item, -2), least)
    share = sum(n for *_, n in tiles) / len(item)
    return (share, len(tiles), max(n for *_, n in tiles)) if share >= coverage else None


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, carry: list[str], text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", least: int = LEAST_TILE, coverage: float = COVERAGE) -> DataFrame:
    """The benchmark items that each whole text holds: (``carry`` columns of ``docs``, item_id, coverage, tiles, longest).

    ``coverage`` is the share of an item's words under tiles of at least
    ``least`` words.  Case and punctuation don't count.  Items of fewer words,
    null ones and an empty benchmark match nothing; null and empty texts hold
    nothing.  Repeated documents and items are reported each time.

    Texts are read once, and only the parts that some item may share are kept.  Documents and
    items then meet by their runs of ``least`` words.  An item is covered only if several of its runs
    are shared, so its most common ones, as of a phrase that many items begin with, lead to no pair.
    """
    spark = docs.sparkSession

    @F.pandas_udf("codes array<long>, runs array<long>")
    def read_item(texts: pd.Series) -> pd.DataFrame:
        codes = [_word_codes(t) for t in texts]
        return pd.DataFrame({"codes": codes, "runs": [_runs(c, least) for c in codes]})

    items = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), read_item(item_text).alias("i"))
    items = keep(items.select("item", "item_id", "i.codes", "i.runs").where(F.size("runs") > 0))
    item_runs = items.select("item", F.size("codes").alias("words"), F.explode("runs").alias("run"))
    bits = spark.sparkContext.broadcast(_bits(item_runs))

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shared_parts(_word_codes(t.as_py()), bits.value, least) for t in batch.column(1)]
            some = [k for k, (_, runs) in enumerate(found) if len(runs)]
            lists = [pa.array([found[k][n] for k in some], pa.list_(pa.int64())) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some, pa.int64())), *lists], names=["carried", "parts", "runs"])
            pa.default_memory_pool().release_unused()  # the process goes on to other tasks

    given = docs.select(F.struct(*carry).alias("carried"), F.col(text))
    read = given.mapInArrow(read_texts, f"carried {given.schema['carried'].dataType.simpleString()}, parts array<long>, runs array<long>")
    texts = keep(read.withColumn("row", F.monotonically_increasing_id()))

    common = item_runs.groupBy("run").agg(F.count("run").alias("times"))
    order = Window.partitionBy("item").orderBy(F.desc("times"), "run")
    needed = F.ceil(F.col("words") * coverage / least)  # fewer shared runs can't cover enough
    telling = item_runs.join(common, "run").withColumn("place", F.row_number().over(order)).where(F.col("place") >= needed)
    pairs = texts.select("row", F.explode("runs").alias("run")).join(telling.select("item", "run"), "run").select("row", "item").distinct()

    @F.pandas_udf("coverage double, tiles int, longest int")
    def compare(parts: pd.Series, codes: pd.Series) -> pd.DataFrame:
        found = [_compare(a, b, least, coverage) or (None, None, None) for a, b in zip(parts, codes)]
        return pd.DataFrame(found, columns=["coverage", "tiles", "longest"]).astype({"coverage": float, "tiles": "Int32", "longest": "Int32"})

    met = pairs.join(texts.select("row", "carried", "parts"), "row").join(items.select("item", "item_id", "codes"), "item")
    # Few bytes make much work here, so tasks must not be merged by size.
    met = met.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row", "item")
    return met.select("carried", "item_id", compare("parts", "codes").alias("c")).where("c.tiles is not null").select("carried.*", "item_id", "c.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item; their columns stay as they are."""
    # Equal texts hold the same items, so texts are told by their hashes, whatever ids they have.
    hashes = lambda t: [F.xxhash64(F.lit(seed), t) for seed in (1, 2)]
    a, b = hashes(docs[text])
    leaked = keep(benchmark_hits(docs.select(a.alias("a"), b.alias("b"), docs[text].alias("text")), benchmark, ["a", "b"]).select("a", "b").distinct())
    return docs.join(leaked.select(F.col("a").alias("_leaked_a"), F.col("b").alias("_leaked_b")), (a == F.col("_leaked_a")) & (b == F.col("_leaked_b")), "left_anti")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return benchmark_hits(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]), ["doc_id"])
