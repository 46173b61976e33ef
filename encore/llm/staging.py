"""Writing an intermediate result to the cluster's shared folder and reading it again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from encore.session import run_dir

#: Folders that the innermost :func:`scratch` block has to remove.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a written table, so that later plans start from files.

    The files outlive any executor, and their size tells Spark whether a later
    join may broadcast them. They stay until the end of the surrounding
    :func:`scratch` block, or for good without one.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    written = _written.get()
    if written is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that :func:`staged` writes inside the block when the block ends.

    Nothing may read them later, so results must be written before. Yields the
    list of their folders; one taken out of it stays.
    """
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield written
    finally:
        _written.reset(outer)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
