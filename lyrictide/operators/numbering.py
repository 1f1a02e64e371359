"""Assign ordered row numbers to a large table without shuffling it into a single partition."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyrictide.runtime import shuffle_partitions


def with_row_index(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``row_index``, ordered by a unique numeric ``key``.

    Rows are numbered within key ranges, then offset by the row count of the preceding ranges. The
    ranges come from quantiles, so gaps in the key don't cause partition skew. Their boundaries are
    constants in the query plan, so a retried task assigns the same row numbers.
    """
    n_ranges = max(shuffle_partitions(df.sparkSession), 2)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(set(df.approxQuantile(key, probabilities, 0.1 / n_ranges))) or [
        0.0
    ]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=key, outputCol="range"
    )
    bucketed = bucketizer.transform(df).withColumn("range", F.col("range").cast("int"))

    rows_before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        bucketed.groupBy("range")
        .count()
        .select("range", rows_before.alias("rows_before"))
    )
    return (
        bucketed.repartitionById(n_ranges, "range")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("range").orderBy(key))
        )
        .join(F.broadcast(offsets), "range")  # at most n_ranges rows
        .select(
            *df.columns, (F.col("rows_before") + F.col("place") - 1).alias("row_index")
        )
    )
