"""Join key and column helpers that are safe to use on document tables with arbitrary contents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def utf8(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def digest(content: Column) -> Column:
    """Compute a 128-bit content hash. A 64-bit hash would risk collisions at a few billion documents."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that sorts by id and distinguishes different texts with the same id."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    name = unique_column_name(df, "_record")
    df = df.withColumn(name, struct_expr)
    return df.withColumns(
        {field: df[name][field] for field in df.schema[name].dataType.names}
    ).drop(name)


def wrap_rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``doc_id`` and ``text``, so new columns cannot overwrite them."""
    return documents.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
    )


def unwrap_rows(wrapped: DataFrame, updates: Mapping[str, str]) -> DataFrame:
    """Expand ``row`` into columns. ``updates`` maps fields to set to their source columns in ``wrapped``."""
    row = col("row")
    for name, source in updates.items():
        row = row.withField(name, col(source))
    return wrapped.select(row.alias("row")).select("row.*")
