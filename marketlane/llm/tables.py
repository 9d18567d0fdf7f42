"""Intermediate tables and global row numbers.

Intermediate results go to the shared folder that the cluster names in
`spark.checkpoint.dir`. A written table cuts the lineage, survives a lost
executor, and gives the planner true sizes for choosing joins.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.storage import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet below the shared folder and read it back."""
    return store(df, purpose)[0]


def store(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """As `stored`, with the folder, for callers that can tell when the table is done with."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a folder that `store` has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Number the rows 0, 1, ... in the order of `order_by`, in parallel.

    Rows are range-partitioned and sorted, and each partition's numbers start
    after those of the partitions before it; only one count per partition
    reaches the driver. Rows equal in all of `order_by` follow in any order.
    A column that is already called `name` is replaced.
    """
    spark = df.sparkSession
    at = "_partition_and_position"
    ordered = stored(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn(at, F.monotonically_increasing_id()),
        "numbered-rows",
    )
    partition = F.shiftright(at, 33)
    counts = sorted((r["part"], r["count"]) for r in ordered.groupBy(partition.alias("part")).count().collect())
    starts = accumulate((n for _, n in counts), initial=0)
    offsets = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)], "_part long, _start long"
    )
    position = F.col(at).bitwiseAND((1 << 33) - 1)
    return (
        ordered.join(F.broadcast(offsets), partition == F.col("_part"))
        .withColumn(name, F.col("_start") + position)
        .drop(at, "_part", "_start")
    )
