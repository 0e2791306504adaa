"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderyard.sources.store import shared_work_dir


#: Tables written since each open `scratch_tables` began, innermost last.
_scratch: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `stored` writes inside the block when it ends, but for those that are to stay.

    Results that read them have to be stored before.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, stays: bool = False) -> DataFrame:
    """Write a DataFrame once and return the written table.

    What follows reads files that every executor reaches, so a lost executor
    costs no earlier step, and ids made while writing never change afterwards.
    """
    path = f"{shared_work_dir(df.sparkSession)}/{name}-{uuid4().hex}"
    if _scratch and not stays:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
