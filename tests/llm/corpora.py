"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "id",
    "row",
    "count",
    "node",
    "owner",
    "content",
    "_record",
    "_spans",
    "_starts",
    "a.b",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 9) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubcdfghlmnprstéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, generate_text(1, 120)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "Word"),
    (6, generate_text(6, 150)),
    (6, generate_text(6, 150)),
    (7, generate_text(70, 60)),
    (7, generate_text(71, 60)),
    (None, generate_text(8, 60)),
    (None, None),
    (-(2**63), generate_text(1, 120)),
    (2**63 - 1, generate_text(9, 30_000)),
    (
        10,
        "İstanbul ΣΑΣ 你好世界 👩‍👩‍👧 é     \x00 \x1f it's  <|endoftext|>\n\n 𝒳٣ ՘x",
    ),
    (11, "a" * 5_000),
]


def make_corpus(
    spark: SparkSession, documents: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row)
        for row in df.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()
    } == {CONFLICTING_COLUMNS}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
