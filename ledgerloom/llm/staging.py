"""Helpers for staging documents between pipeline steps."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ledgerloom.session import new_work_folder


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the columns an operator reads, to avoid name collisions with its internal columns."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_columns
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` so an operator can pass them through unchanged."""
    return struct("*").alias("row")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write the DataFrame to shared storage bucketed by ``key``, so grouping on it needs no shuffle."""
    spark = df.sparkSession
    table_name = f"ledgerloom_{uuid.uuid4().hex}"
    df.write.bucketBy(shuffle_partitions(spark), key).saveAsTable(
        table_name,
        "parquet",
        path=new_work_folder(spark, "buckets"),
        compression="zstd",
    )
    bucketed = spark.table(table_name)
    # Spark reads bucketing only from the catalog. It is now in the plan, and the drop keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
