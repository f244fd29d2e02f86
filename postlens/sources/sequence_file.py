"""Hadoop SequenceFiles of (Text, Text) pairs, the staging form of a bulk load.

PySpark reaches SequenceFiles only through the RDD API, so the pairs pass
through Python once.  Use this for exported result tables, not raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes ``key`` and ``value`` (cast to text) as a SequenceFile of Text pairs."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string"))
    pairs.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) text pairs of a SequenceFile of Text pairs."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, "key string, value string")
