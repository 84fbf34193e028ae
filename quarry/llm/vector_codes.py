"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Codebooks are fitted by Lloyd's rounds on whole numbers, so the result doesn't
depend on the order of rows.  Parts live in partitions of their codebook entry
(large entries are split by a salt).  In each round the owners of an entry sum up
the parts they hold, and only parts that change their entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import keep
from quarry.sources.tables import read_table

OWNER_PARTS = 1 << 18


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` whole numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each part, ties to the lower one, and the squared distance."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    number = np.float64 if 4 * largest**2 * book.shape[1] < 2**53 else np.int64  # floats hold these sums exactly, and multiply faster
    away = (book * book).sum(1) - 2 * (parts.astype(number) @ book.T.astype(number)).astype(np.int64)
    entry = away.argmin(1)
    return entry, away[np.arange(len(parts)), entry] + (parts * parts).sum(1)


def _assign(members: DataFrame, books: np.ndarray) -> DataFrame:
    """``members`` with their nearest ``entry`` and ``error``; ``moved`` tells whether the entry is another one than before."""
    width = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, parts = batch["position"].to_numpy(), _matrix(batch["part"], width)
            entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p, book in enumerate(books):
                here = np.flatnonzero(position == p)
                for at in range(0, len(here), 4096):
                    rows = here[at : at + 4096]
                    entry[rows], error[rows] = nearest_entries(parts[rows], book)
            moved = pa.array(entry != batch["entry"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["position"], batch["part"], pa.array(entry), pa.array(error), moved],
                ["row", "position", "part", "entry", "error", "moved"],
            )

    return members.select("row", "position", "part", "entry").mapInArrow(
        assign, "row long, position int, part array<long>, entry int, error long, moved boolean"
    )


def _means(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry replaced by the mean of its members, rounded down; unused entries stay."""
    n_books, n_entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_books * n_entries, width), np.int64), np.zeros(n_books * n_entries, np.int64)
        for batch in batches:
            owner = batch["position"].to_numpy() * n_entries + batch["entry"].to_numpy()
            np.add.at(sums, owner, _matrix(batch["part"], width))
            counts += np.bincount(owner, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["owner", "n", "sums"])

    by_task = members.select("position", "entry", "part").mapInArrow(total, "owner long, n long, sums array<long>")
    by_component = by_task.select("owner", "n", F.posexplode("sums").alias("at", "s")).groupBy("owner", "at").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    out = books.reshape(-1, width).copy()
    for r in by_component.collect():  # one number for each component of the codebooks
        out[r["owner"], r["at"]] = r["s"] // r["n"]
    return out.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, carry: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array by part, entry and component.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers below 2**28 in size.  The
    first table has vec_id, the columns named in ``carry``, ``code`` (an entry for each part) and
    ``error`` (squared distance between the vector and its entries).  Each codebook starts
    as the parts of the vectors with the smallest ids, ``entries`` of them or all, if fewer.

    Rows with a null vector or component are left out.  A repeated row counts each time and gets
    a row each time; of equal ids the smaller vector comes first.  Vectors that are shorter than the
    longest, or whose length can't be divided by ``parts``, count as if they ended in zeros.
    Without vectors there are no rows and no entries.
    """
    whole = vectors.where("v is not null and not exists(v, x -> x is null)")
    rows = keep(whole.select("vec_id", "v", *carry).withColumn("row", F.monotonically_increasing_id()))
    n, longest = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(1, -(-(longest or 0) // parts))
    first = [r["v"] + [0] * (parts * width - len(r["v"])) for r in rows.orderBy("vec_id", "v").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), parts * width - F.size("v")))
    cut = F.array(*[F.slice(filled, p * width + 1, width) for p in range(parts)])
    members = rows.select("row", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"))
    salt = F.pmod(F.xxhash64("row"), F.lit(1 + (n or 0) // OWNER_PARTS))
    for _ in range(rounds if n else 0):
        assigned = keep(_assign(members, books), partition_by="moved")
        members = assigned.where("not moved").unionByName(assigned.where("moved").repartition("position", "entry", salt))
        books = _means(members, books)
    named = _assign(members, books).groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]).alias("code"), F.sum("error").alias("error")
    )
    return rows.drop("v").join(named, "row").drop("row"), books


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks.

    Components are scaled by 1024 and rounded down; embeddings with a component
    that is null or isn't finite are left out.
    """
    table = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding", "label"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table.where(finite).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    codes, books = compress_vectors(vectors, carry=("label",))
    codes = keep(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
