"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join follows chosen paths.  In each of several runs, a text goes down a path
of sampled shingles: all texts share the sampling, so two of them stay together
with a probability that is their similarity.  A path that has few texts ends
there, and its texts are compared by brute force; one that has many is split by
the next sampled shingle.  Runs are repeated until a pair at the threshold is
missed almost never.

Comparing on the paths uses short sketches and only tells which texts may belong
together.  Each such group is then compared in full by its real shingles, which
decides every link.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import keep
from quarry.operators.components import connected_components
from quarry.sources.tables import read_table

SHINGLE, SIMILARITY = 5, 0.8
RUNS, DEPTH = 16, 4  # a pair at the threshold is missed once in 5,000 on the deepest paths, else far less often
BUCKET = 512  # texts on a path, or parts of a group, that are compared at once
SKETCH_MATCHES = 35  # of 64; five standard deviations below what a pair at the threshold has

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_SALTS = np.array([int.from_bytes(hashlib.blake2b(bytes([k]), digest_size=8).digest(), "big") | 1 for k in range(RUNS * DEPTH)], np.uint64)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; shorter texts are one run.  Case and punctuation don't count."""
    words = WORD.findall((text or "").lower().encode("utf-8", "surrogatepass"))
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if not len(codes):
        return codes
    size = min(size, len(codes))
    out = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        out = (out + codes[k : k + len(out)]) * _MIX[0]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sampled(own: np.ndarray) -> np.ndarray:
    """For each level of each run, the shingle that comes first in the level's order (32 bits of it)."""
    least = np.empty(len(_SALTS), np.uint64)
    for at in range(0, len(_SALTS), 8):
        order = own[:, None] * _SALTS[at : at + 8]
        order ^= order >> np.uint64(32)
        least[at : at + 8] = (order * _MIX[1]).min(axis=0)
    return (least >> np.uint64(32)).astype(np.uint32)


def roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row of each row's component, for a symmetric matrix of links."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _features(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, path, sketch) of each text that has words; equal sets of shingles have equal keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                keys, paths, sketches, kept = [], [], [], []
                for k, text in enumerate(part.column(1)):
                    own = shingles(text.as_py())
                    if len(own):
                        first = sampled(own)
                        keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                        paths.append(first.view(np.int32))
                        sketches.append(first.astype(np.uint8).tobytes())
                        kept.append(k)
                ids = part.column(0).take(pa.array(kept, pa.int32()))
                columns = [ids, pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.int32())), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "path", "sketch"])

    return docs.mapInArrow(read, "doc_id long, text_key binary, path array<int>, sketch binary")


def _brute_force(rows: DataFrame) -> DataFrame:
    """Edges (src, dst) that join the texts of each path whose sketches are alike; linear in the rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            path = table["path"].to_numpy()
            last = int(np.searchsorted(path, path[-1])) if len(path) else 0
            rest = table.slice(last).combine_chunks().to_batches()[0] if len(path) else None
            yield joined(table.slice(0, last))
        if rest is not None:
            yield joined(pa.Table.from_batches([rest]))

    def joined(table: pa.Table) -> pa.RecordBatch:
        path, ids = table["path"].to_numpy(), table["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, len(_SALTS))
        bounds = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        root = np.arange(len(path))
        for a, b in zip(bounds, bounds[1:]):
            if b - a == 2:
                root[a + 1] -= np.count_nonzero(sketches[a] == sketches[a + 1]) >= SKETCH_MATCHES
            elif b - a > 2:
                own = sketches[a:b]
                root[a:b] = a + roots(np.stack([np.count_nonzero(own == x, axis=1) >= SKETCH_MATCHES for x in own]))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_pydict({"src": ids[linked], "dst": ids[root[linked]]})

    ordered = rows.select("path", "doc_id", "sketch").repartition("path").sortWithinPartitions("path")
    return ordered.mapInArrow(compare, "src long, dst long")


def _candidates(texts: DataFrame) -> DataFrame:
    """Edges between texts that may be similar, from all runs.

    All sides of the joins grow with the corpus, so none of them is broadcast.
    """
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1)))
    steps = texts.select("doc_id", "path", run.alias("run")).select("doc_id", F.slice("path", F.col("run") * DEPTH + 1, DEPTH).alias("step"), "run")
    open_paths = steps.select("doc_id", "step", F.xxhash64("run", F.col("step")[0]).alias("path"))
    found = []
    for level in range(1, DEPTH + 1):
        sizes = keep(open_paths.groupBy("path").agg(F.count("path").alias("n")).where("n > 1"))
        members = open_paths.join(sizes.hint("merge"), "path")
        few = members.where(F.col("n") <= BUCKET).select("path", "doc_id").join(texts.select("doc_id", "sketch").hint("merge"), "doc_id")
        found.append(keep(_brute_force(few)))
        many = sizes.where(F.col("n") > BUCKET)
        if many.isEmpty():
            break
        if level == DEPTH:  # texts that many samples didn't part: all of them are compared in full
            first = open_paths.join(many, "path").groupBy("path").agg(F.min("doc_id").alias("dst"))
            found.append(open_paths.join(first, "path").select(F.col("doc_id").alias("src"), "dst"))
        else:
            open_paths = keep(open_paths.join(many, "path").select("doc_id", "step", F.xxhash64("path", F.col("step")[level]).alias("path")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[texts[column] > 1], column[texts[column] > 1]
    # Shingles that the same texts have become one column, with their number as its weight.
    salt = np.random.default_rng(0).integers(1, 2**62, len(sets), np.uint64)
    members = np.zeros(len(texts), np.uint64)
    np.add.at(members, column, salt[owner])
    _, first, alike, weight = np.unique(members, return_index=True, return_inverse=True, return_counts=True)
    kept = first[alike[column]] == column
    owner, column, weight = owner[kept], alike[column[kept]], weight.astype(np.float32)
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, len(weight), 4096):
        here = (column >= at) & (column < at + 4096)
        has = np.zeros((len(sets), min(4096, len(weight) - at)), np.float32)
        has[owner[here], column[here] - at] = 1
        shared += (has * weight[at : at + 4096]) @ has.T
    return shared


def _links(table: pa.Table) -> pa.Table:
    """Links of each text within one group, or between two parts of a large one: (doc_id, links, root)."""
    ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
    sets = [np.frombuffer(table["shingles"][k].as_py(), np.uint64) for k in first.tolist()]
    part, a, b = table["part"].to_numpy()[first], table["a"][0].as_py(), table["b"][0].as_py()
    sizes, shared = np.array([len(s) for s in sets]), _overlaps(sets)
    linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(linked, False)
    if a != b:  # links within a part are found where it meets itself
        linked &= part[:, None] != part
    return pa.table({"doc_id": ids, "links": linked.sum(axis=1), "root": ids[roots(linked)]})


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate class of every document: (doc_id, class_id, text_id, n_links).

    Texts are linked whose sets of five-word shingles have a Jaccard similarity
    of 0.8 or more.  ``class_id`` is the smallest id of all documents that links
    connect.  ``text_id`` is the smallest id with the same set of shingles, and
    ``n_links`` the number of different sets that are linked to it, so copies
    are never paired with each other.  Null texts and texts without a word are
    in a class of their own.  Ids are whole numbers; repeated rows count once in
    the links and are all returned.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    features = keep(_features(rows))
    texts = features.groupBy("text_key").agg(F.min("doc_id").alias("text_id"))
    firsts = keep(features.join(texts.select(F.col("text_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    groups = keep(connected_components(_candidates(firsts)))
    parts = groups.groupBy("component").agg(F.ceil(F.count("node") / BUCKET).cast("int").alias("parts"))
    members = (
        groups.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.col("node").alias("doc_id"), "component", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t).tobytes(), na_action=None)

    wanted = rows.join(groups.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi").select("doc_id", packed("text").alias("shingles"))
    compared = members.join(wanted.hint("merge"), "doc_id").groupBy("component", "a", "b").applyInArrow(_links, "doc_id long, links long, root long")
    compared = keep(compared)
    degree = compared.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    classes = connected_components(compared, "doc_id", "root")
    linked = degree.join(classes, degree["doc_id"] == classes["node"]).select(F.col("doc_id").alias("text_id"), "n_links", "component")
    known = texts.join(linked, "text_id", "left")
    owned = rows.select("doc_id").join(features.select("doc_id", "text_key").distinct(), "doc_id", "left").join(known, "text_key", "left")
    text_id = F.coalesce("text_id", "doc_id")
    return owned.select("doc_id", F.coalesce("component", text_id).alias("class_id"), text_id.alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one of the smallest id; columns stay as they are.

    Of rows that repeat an id together with its text one stays.
    """
    extra = keep(similar_texts(docs, doc_id, text).where("doc_id != class_id").select(F.col("doc_id").alias(doc_id)))
    ids = docs.select(doc_id).where(F.col(doc_id).isNotNull())
    repeated = keep(ids.groupBy(doc_id).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(doc_id))
    # Only rows of repeated ids are compared again, so the other texts aren't moved for it.
    single = docs.join(extra.unionByName(repeated), doc_id, "left_anti").select(*docs.columns)
    again = docs.join(repeated, doc_id, "left_semi").join(extra, doc_id, "left_anti").select(*docs.columns)
    return single.unionByName(again.dropDuplicates([doc_id, text]))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
