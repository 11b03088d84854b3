"""Helpers for reading corpus tables, building document keys and adding columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: int>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias(column)


def document_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` (nulls first) and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
