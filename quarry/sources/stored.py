"""Stored catalog tables: reset, replace, append with keys, merge by key, constraint checks."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ordering import global_index
from quarry.session import shared_path


def new_location(spark: SparkSession, name: str) -> str:
    """A new folder for the rows of a stored table, under the session's warehouse folder."""
    return shared_path(spark, "quarry_tables", f"{name}-{uuid.uuid4().hex}")


def _point_to(spark: SparkSession, name: str, schema: StructType, partition_by: list[str], location: str) -> None:
    """Declare ``name`` as the Parquet files in ``location``; files of an earlier declaration stay."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def reset_table(spark: SparkSession, name: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Leave ``name`` as an empty Parquet table of ``schema``."""
    _write_and_point(spark.createDataFrame([], schema), name, schema, partition_by or [])


def replace_table(df: DataFrame, name: str) -> None:
    """Give stored table ``name`` the rows of ``df`` (columns matched by name).

    The rows are written to a new folder, and the table only then switched to
    it: a job that dies while writing leaves the earlier rows in place, and
    ``df`` may read the table itself.
    """
    spark = df.sparkSession
    partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    _write_and_point(df, name, spark.table(name).schema, partition_by)


def _write_and_point(df: DataFrame, name: str, schema: StructType, partition_by: list[str]) -> None:
    location = new_location(df.sparkSession, name)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.partitionBy(*partition_by).parquet(location)
    _point_to(df.sparkSession, name, schema, partition_by, location)


def append_rows(df: DataFrame, name: str, id_col: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` isn't stored in ``name`` yet.

    They get the next consecutive ``id_col`` after the greatest stored one, in order
    of ``key``.  Stored rows never change, and appending the same rows again, also
    after a job that died, adds nothing.  Of rows with equal keys one is appended.
    """
    spark = df.sparkSession
    stored = spark.table(name)
    start = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    new = df.join(stored.select(key), key, "left_anti").dropDuplicates([key])
    numbered = global_index(new, [key], "_pos").withColumn(id_col, F.col("_pos") + start + 1)
    numbered.select(*stored.columns).write.insertInto(name)


def merge_latest(spark: SparkSession, name: str, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge ``batch`` into stored table ``name``, keeping one row per ``key``.

    The kept row is the one with the greatest ``order_col``; among equal values
    the whole row decides, so exact copies collapse and re-merging a batch, or
    merging batches in another order, leaves the same table.
    """
    stored = spark.table(name)
    cols = stored.columns
    others = [c for c in cols if c not in (key, order_col)]
    merged = (
        stored.unionByName(batch.select(*cols))
        .groupBy(key)
        .agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best"))
        .select(key, *[F.col("_best")[c].alias(c) for c in [order_col] + others])
        .select(*cols)
    )
    replace_table(merged, name)
    return spark.table(name)


@dataclass(frozen=True)
class Constraint:
    """One declared rule of a table.

    kind is ``unique`` (rows beyond the first per non-null key), ``not_null``,
    ``foreign_key`` (non-null values missing from ``parent``'s ``parent_col``)
    or ``max_length``.
    """

    table: str
    name: str
    kind: str
    column: str
    parent: str | None = None
    parent_col: str | None = None
    length: int | None = None


def check_constraints(tables: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """Count violations of each constraint: (table_name, constraint_name, violations)."""
    parts = []
    for c in constraints:
        df = tables[c.table]
        col = F.col(c.column)
        if c.kind == "unique":
            counted = df.where(col.isNotNull()).agg((F.count(F.lit(1)) - F.count_distinct(col)).alias("v"))
        elif c.kind == "not_null":
            counted = df.agg(F.count_if(col.isNull()).alias("v"))
        elif c.kind == "max_length":
            counted = df.agg(F.count_if(F.length(col) > c.length).alias("v"))
        elif c.kind == "foreign_key":
            parent = tables[c.parent].select(F.col(c.parent_col).alias("_k")).distinct()
            counted = (
                df.where(col.isNotNull())
                .join(parent, col == F.col("_k"), "left_anti")
                .agg(F.count(F.lit(1)).alias("v"))
            )
        else:
            raise ValueError(f"unknown constraint kind {c.kind!r}")
        parts.append(
            counted.select(
                F.lit(c.table).alias("table_name"),
                F.lit(c.name).alias("constraint_name"),
                F.col("v").cast("long").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace stored table ``name`` with ``df`` (schema from ``df``) and return the stored rows."""
    spark = df.sparkSession
    reset_table(spark, name, df.schema, partition_by)
    replace_table(df, name)
    return spark.table(name)
