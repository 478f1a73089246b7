"""Tables that grow by small additions and stay right when an addition is repeated.

There are two ways to add rows. ``add_missing`` compares keys: a row whose key is stored already is left
out, so merging the same rows twice changes nothing. ``replace_batch`` keeps the rows of each numbered
batch in a folder of their own, so a batch that is written again after a failure replaces itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.values import text_digest


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, in any store that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def add_missing(rows: DataFrame, path: str, key: str | Sequence[str], period: str) -> DataFrame:
    """Adds the rows whose ``key`` the Parquet folder ``path`` lacks, one for each key; returns all rows stored.

    ``period`` is a column that follows from the key and takes few values, such as a month. Only stored
    rows of the periods that arrive are compared, and each file is written in its order, so that Parquet's
    statistics let the reader skip the others. Stored files are never rewritten. An addition that fails
    half-way is completed by running it again.

    Keys of any length are compared by 128 bits of their SHA-256, by which arriving rows are shuffled once. Of
    stored rows only these bits are shuffled.
    """
    spark = rows.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    digest = text_digest(*keys).alias("key_digest")
    arriving = rows.select("*", digest).repartition("key_digest").dropDuplicates(["key_digest"])
    if folder_exists(spark, path):
        periods = [r[0] for r in rows.select(period).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col(period).isin(periods))
        arriving = arriving.join(stored.select(digest), "key_digest", "left_anti")
    arriving.select(rows.columns).sortWithinPartitions(period, *keys).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_batch(rows: DataFrame, path: str, batch: int, folders: Sequence[str] = ()) -> None:
    """Writes the rows of one batch in place of what an earlier attempt at it left.

    With ``folders``, rows are stored apart by these columns.
    """
    rows.write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches; a column that only some of them have is NULL in the others."""
    return spark.read.option("mergeSchema", "true").parquet(path).drop("batch")
