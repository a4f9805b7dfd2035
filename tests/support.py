"""Assertion helpers and plain-Python reference implementations for checking Spark results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from callplan.sources.tables import SCHEMAS


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str, order: str = "visit_id") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a relative tolerance of 1e-9 (1e-6 for float32)."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_fields = [
        field
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    if sort_keys := [(field.name, "ascending") for field in sort_fields]:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_values, expected_values = (
            actual[field.name].to_pylist(),
            expected[field.name].to_pylist(),
        )
        value_type = (
            field.type.value_type if pa.types.is_list(field.type) else field.type
        )
        if pa.types.is_floating(value_type):
            tolerance = 1e-6 if value_type == pa.float32() else 1e-9
            expected_values = [
                value and pytest.approx(value, rel=tolerance, nan_ok=True)
                for value in expected_values
            ]
        assert actual_values == expected_values, field.name


def to_dense_matrix(
    vectors_df: DataFrame, width: int
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the sparse vectors in ``positions`` and ``entries`` as a dense matrix, along with the source rows."""
    vectors_pdf = vectors_df.toArrow().to_pandas()
    matrix = np.zeros((len(vectors_pdf), width))
    for row, positions, entries in zip(
        matrix, vectors_pdf.positions, vectors_pdf.entries
    ):
        row[positions] = entries
    return matrix, vectors_pdf


def reference_greedy_assign(candidates: Iterable[tuple]) -> list[tuple]:
    """Run sequential greedy assignment on (contact_id, visit_id, rep, slot_no, score) candidates."""
    assigned_contacts = set()
    assigned_slots = set()
    accepted = []
    for candidate in sorted(candidates, key=lambda c: (-c[4], c[1], c[3])):
        contact, _, rep, slot_no, _ = candidate
        if contact not in assigned_contacts and (rep, slot_no) not in assigned_slots:
            assigned_contacts.add(contact)
            assigned_slots.add((rep, slot_no))
            accepted.append(candidate)
    return sorted(accepted)


def assert_meets_baselines(predictions_df: DataFrame, labelled_df: DataFrame) -> None:
    """Assert the model keeps up with the ``success_rate > 0.5`` baseline on train and beats a constant one on test."""
    calls = labelled_df.join(
        predictions_df.select("visit_id", "p_success", "predicted"), "visit_id"
    ).toPandas()
    train = calls[calls.split == "train"]
    test = calls[calls.split == "test"]
    assert len(calls) == labelled_df.count()
    assert calls.p_success.between(0, 1).all() and calls.predicted.equals(
        calls.p_success > 0.5
    )
    assert (train.predicted == train.label).mean() >= (
        (train.success_rate > 0.5) == train.label
    ).mean() - 0.02
    assert ((test.p_success - test.label) ** 2).mean() < 0.6 * (
        (train.label.mean() - test.label) ** 2
    ).mean()
