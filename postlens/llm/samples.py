"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``text`` and the columns of ``labels`` but the id, for at most ``size`` labels taken by a hash of their id.

    ``labels`` has one label row per document; those whose document is missing
    are left out.  The sample's ids and labels are sent to every task.
    """
    ids = F.col(id_column).cast("string")
    chosen = (labels.where(F.col(id_column).isNotNull())
              .orderBy(F.xxhash64(ids), *labels.columns).limit(size).withColumnRenamed(id_column, "_id"))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").drop("_id")
