"""Results that later steps read again, kept where every executor finds them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import checkpoint_dir


def keep(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and read it from there.

    This cuts the lineage: what was computed outlives the executors that did it.
    The table stays until the folder is emptied, as the result may be read at
    any later time.  ``partition_by`` names a column whose values get folders of
    their own, so that reading some of them skips the others.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
