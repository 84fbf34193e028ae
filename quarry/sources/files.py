"""Delimited text files: summaries for people, and whole tables handed over without loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are doubled inside a quoted value, backslashes mean nothing, and white space belongs to the value.
_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, sep: str = ";", single_file: bool = False) -> None:
    """Write a result table as delimited UTF-8 text with a header.

    ``single_file`` gathers the rows into one part file; use it only for small
    results such as summaries.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", "UTF-8").csv(path)


def write_exchange(df: DataFrame, folder: str) -> None:
    """Hand ``df`` over as comma-separated UTF-8 files with a header, in a new ``folder``.

    A missing value is nothing between two commas, and an empty text ``""``.  Numbers, dates and
    times are written as Spark casts them to text, which keeps every digit.  The folder also gets
    a list of its files and the number of their rows (``manifest``), by which
    :func:`read_exchange` notices when something was lost on the way.
    """
    spark = df.sparkSession
    written = Observation()
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    texts.observe(written, F.count(F.lit(1)).alias("rows")).write.options(**_CSV).csv(f"{folder}/data")
    names = [path.rsplit("/", 1)[1] for path in spark.read.text(f"{folder}/data").inputFiles()]
    listed = spark.createDataFrame([(name, written.get["rows"]) for name in names], "file string, rows long")
    listed.coalesce(1).write.options(**_CSV).csv(f"{folder}/manifest")


def read_exchange(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Load what :func:`write_exchange` wrote, with the column types of ``schema``.

    Fails where a file is missing, holds fewer rows than were written, or has a
    value that isn't of its column's type.
    """
    listed = spark.read.schema("file string, rows long").options(**_CSV).csv(f"{folder}/manifest").collect()
    if not listed:
        raise FileNotFoundError(f"{folder} lists no files")
    # An unquoted nothing reads as a text that no value can equal, and that text as null.
    reader = spark.read.options(**_CSV, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex)
    texts = reader.schema(StructType([StructField(f.name, StringType()) for f in schema]))
    rows = texts.csv([f"{folder}/data/{name}" for name, _ in listed])
    if (found := rows.count()) != listed[0]["rows"]:
        raise ValueError(f"{folder} holds {found} rows, {listed[0]['rows']} were written")
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
