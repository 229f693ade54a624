"""Intermediate results in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from viewtally.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows never repeats the work before it, and lost executors lose nothing.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
