"""Join a corpus to a lookup table that matches a small fraction of its rows, without shuffling the rest.

Lookup tables grow with the corpus, so they are never broadcast. A size-capped Bloom filter of their keys is
broadcast instead, and only rows that pass it are shuffled. A saturated filter just lets more rows through.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from callplan.llm.columns import unique_column_name
from callplan.operators.groups import Groups
from callplan.operators.screening import screen
from callplan.sources.scratch import materialize


def inner_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, groups: Groups | None = None
) -> DataFrame:
    """Inner-join a lookup table with one row per ``key``. If ``df`` may be skewed, ``groups`` gives its hot keys."""
    lookup = materialize(lookup)
    matched_column = unique_column_name(df, "_found")
    candidates, _ = _prefilter_by_key(df, lookup, key)
    return (
        _skew_aware_join(
            candidates, lookup.withColumn(matched_column, lit(True)), key, groups
        )
        .filter(matched_column)
        .drop(matched_column)
    )


def attach(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_column: str,
    groups: Groups | None = None,
) -> DataFrame:
    """Left-join a (key, value) lookup with unique keys, adding the value as ``output_column`` (null if unmatched)."""
    key_column = unique_column_name(df, "_key")
    lookup = materialize(lookup.toDF(key_column, output_column))
    candidates, non_candidates = _prefilter_by_key(
        df.withColumn(key_column, key), lookup, key_column
    )
    unmatched = non_candidates.drop(key_column).withColumn(output_column, lit(None))
    return (
        _skew_aware_join(candidates, lookup, key_column, groups)
        .drop(key_column)
        .union(unmatched)
    )


def _skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, groups: Groups | None
) -> DataFrame:
    return (replace(groups, keys=(key,)) if groups else Groups((key,))).join(df, lookup)


def _prefilter_by_key(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely is not."""
    return screen(
        df,
        lookup,
        key,
        unique_column_name(df, "_word"),
        unique_column_name(df, "_bits"),
    )
