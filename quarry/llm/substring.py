"""Removing passages that an earlier document, or the same one, already has.

A passage is a window of words.  Windows are dealt to shards by an anchor, the
smallest hash of a few words within them, so that equal windows meet and
neighbouring ones mostly stay together as a run.  A shard puts the words of its
runs into a compressed full-text index and searches it for every window.

Most text never gets that far.  Anchors that occur once can't hold a repeat, and
runs that are equal from end to end are settled by the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fmindex import FMIndex
from quarry.llm.shared import keep
from quarry.sources.tables import read_table

WINDOW, ANCHOR = 20, 5
SHARD_RUNS = 20_000
#: Different runs around one anchor, such as a line that every page has; beyond this its windows are dealt one by one.
CROWDED = 2_000

_MIX = np.array([0x9E3779B97F4A7C15], np.uint64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` neighbours, from hashes of halves."""
    if length == 1:
        return codes
    half = length // 2
    left, right = _hashes(codes, half), _hashes(codes, length - half)
    n = len(codes) - length + 1
    out = (left[:n] * _MIX + right[half : half + n]) * _MIX
    return out ^ out >> np.uint64(31)


def _runs(codes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each run of windows that share their anchor."""
    least, span, width = _hashes(codes, anchor), 1, window - anchor + 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    starts = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
    return starts, np.diff(np.append(starts, len(least))), least[starts].view(np.int64)


def _all_runs(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(anchor, content, doc_id, start, n, kinds) of every run; ``kinds`` is 2 where a run may repeat itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, out = batch.slice(at, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    codes = _codes(_words(text.as_py()))
                    if len(codes) >= window:
                        starts, n, anchors = _runs(codes, window, anchor)
                        # Sums of one hash for each word and place tell runs of equal length apart.
                        windows = _hashes(codes, window)
                        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(windows)))
                        content = windows[starts] * _MIX ^ (sums[starts + n] - sums[starts])
                        _, same, times = np.unique(windows, return_inverse=True, return_counts=True)
                        looped = np.logical_or.reduceat(times[same] > 1, starts)
                        columns = (starts, n, 1 + looped)
                        out.append((anchors, content.view(np.int64), np.full(len(n), doc_id), *(c.astype(np.int32) for c in columns)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["anchor", "content", "doc_id", "start", "n", "kinds"])

    return docs.mapInArrow(cut, "anchor long, content long, doc_id long, start int, n int, kinds int")


def _search(window: int):
    """Repeated windows among the runs of a shard."""

    def search(table: pa.Table) -> pa.Table:
        rows = pd.DataFrame({c: table[c].to_numpy() for c in ("doc_id", "start", "n")})
        order = np.lexsort((rows["start"], rows["doc_id"]))
        rows = rows.iloc[order]
        once = ~rows.duplicated(["doc_id", "start"]).to_numpy()  # a repeated row is the same place, not a later one
        rows, order = rows[once], order[once]
        words = [np.frombuffer(table["words"][int(k)].as_py(), np.uint64) for k in order]
        stop = np.zeros(1, np.uint64)
        values, symbols = np.unique(np.concatenate([x for w in words for x in (w, stop)]), return_inverse=True)
        lengths = np.array([len(w) + 1 for w in words])
        begins = np.cumsum(lengths) - lengths
        symbols = symbols + 1
        symbols[begins + lengths - 1] = 0
        n = rows["n"].to_numpy()
        run = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        found = FMIndex(symbols, window).repeated(begins[run] + offset, window)
        run, offset = run[found], offset[found]
        return _joined(rows["doc_id"].to_numpy()[run], rows["start"].to_numpy()[run] + offset, window)

    return search


def _joined(doc_ids: np.ndarray, starts: np.ndarray, window: int) -> pa.Table:
    """(doc_id, start, stop) of the words under neighbouring windows, in order."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(doc_ids) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return pa.table({"doc_id": pa.array(doc_ids[first], pa.int64()), "start": pa.array(starts[first], pa.int32()), "stop": pa.array(starts[last] + window, pa.int32())})


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Stretches of words that occur earlier: (doc_id, start, stop), counted in words; they may overlap.

    A word belongs to one if ``window`` consecutive words around it also start
    at an earlier place: in a document of a smaller id, or before in the same
    one.  Words are parted by ASCII white space and compared as they are.  Texts
    that are null or shorter than a window have none.  Ids are whole numbers.
    Rows of one id are copies of one document: none is earlier than another.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = keep(_all_runs(rows, window, anchor))
    common = runs.groupBy("anchor").agg(F.sum("kinds").alias("times")).where("times > 1").select("anchor")
    runs = keep(runs.join(common, "anchor"))
    place = F.struct("doc_id", "start")
    firsts = keep(runs.groupBy("anchor", "content", "n").agg(F.min(place).alias("first"), F.count("n").alias("times"), F.max("kinds").alias("own")))
    copies = runs.join(firsts.where("times > 1"), ["anchor", "content", "n"]).where(place != F.col("first"))
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("n") + window - 1).alias("stop"))

    kinds = firsts.groupBy("anchor").agg(F.sum("own").alias("kinds")).where("kinds > 1")
    contested = keep(firsts.join(kinds, "anchor").select("anchor", "first.doc_id", "first.start", "n", (F.col("kinds") > CROWDED).alias("crowded")))
    shards = max(1, -(-contested.count() // SHARD_RUNS))
    wanted = contested.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "start", "n", "crowded")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, out = batch.slice(at, 200), []
                for own, value, asked in zip(*(c.to_pylist() for c in part.columns)):
                    codes = _codes(_words(value)) if asked else None
                    windows = _hashes(codes, window).view(np.int64) if asked and any(r["crowded"] for r in asked) else None
                    for r in asked or ():
                        a, n = r["start"], r["n"]
                        if r["crowded"]:
                            out += [(None, own, k, 1, None, int(windows[k])) for k in range(a, a + n)]
                        else:
                            out.append((r["shard"], own, a, n, codes[a : a + n + window - 1].tobytes(), None))
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "start", "n", "words", "alone"])

    # A left join, as the caller's: both then share one shuffle of the texts.
    fetched = rows.join(wanted, "doc_id", "left").select("doc_id", "text", "runs")
    fetched = keep(fetched.mapInArrow(fetch, "shard int, doc_id long, start int, n int, words binary, alone long"))
    searched = fetched.where("shard is not null").groupBy("shard").applyInArrow(_search(window), "doc_id long, start int, stop int")
    # Of crowded runs, all windows are repeats but the first of each kind.
    fresh = fetched.where("alone is not null").groupBy("alone").agg(F.min(place).alias("first")).select("first.*", F.lit(0).alias("n"))
    marks = contested.where("crowded").select("doc_id", "start", "n").unionByName(fresh)
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("marks"))

    def all_but_fresh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = [], []
            for own, marked in zip(*(c.to_pylist() for c in batch.columns)):
                repeats = {k for m in marked for k in range(m["start"], m["start"] + m["n"])} - {m["start"] for m in marked if not m["n"]}
                ids += [own] * len(repeats)
                starts += sorted(repeats)
            yield from _joined(np.array(ids, np.int64), np.array(starts, np.int64), window).to_batches()

    crowded = marks.mapInArrow(all_but_fresh, "doc_id long, start int, stop int")
    return copies.unionByName(searched).unionByName(crowded)


def drop_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the words of its repeated passages: (doc_id, n_words, n_removed, kept).

    ``kept`` has the other words, parted by single spaces; it is empty for null
    texts and where nothing is left.  A repeated row gets the same result each time.
    """
    found = repeated_passages(docs, doc_id, text, window)
    passages = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("passages"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, out = batch.slice(at, 1000), []
                for value, gone in zip(part.column(1), part.column(2).to_pylist()):
                    words = _words(value.as_py())
                    edges = np.zeros(len(words) + 1, np.int64)
                    for p in gone or ():
                        edges[p["start"]] += 1
                        edges[p["stop"]] -= 1
                    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist() if gone else range(len(words))
                    out.append((len(words), len(words) - len(kept), b" ".join([words[k] for k in kept]).decode("utf-8", "surrogatepass")))
                n, removed, text = zip(*out)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    joined = rows.join(passages, "doc_id", "left").select("doc_id", "text", "passages")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    kept = drop_repeated(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
