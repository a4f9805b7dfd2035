"""Queries that run each corpus operator on the tables in a data directory, as functions of ``(spark, data_dir)``.

The results report counts and digests in place of text and token ids, so that two runs can be
compared. ``statements`` contains reference SQL for some of the queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from callplan.llm.columns import utf8
from callplan.llm.decontamination import find_contamination
from callplan.llm.line_dedup import remove_repeated_lines
from callplan.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from callplan.llm.packing import explode_pieces, pack_documents
from callplan.llm.pii import detect_pii
from callplan.llm.quality import learn_quality_rules
from callplan.llm.repeats import remove_repeats
from callplan.llm.sharding import assign_shards
from callplan.llm.token_counts import count_tokens
from callplan.llm.tokenizing import read_tokenizer

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# PII kinds that are detected without a context cue. The report has a separate count for each.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = explode_pieces(
        pack_documents(documents, read_tokenizer(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )
    return pieces.select(
        col("document").alias("doc_id"),
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir)).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% Jaccard similarity of word bigrams."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return detect_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing three-line windows that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", col("kept_text").alias("text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes across the corpus and report the bytes removed per document.

    Repeated passages of over 50 words can fall below that threshold, so their bytes are counted separately.
    """
    return remove_repeats(
        read_corpus_table(spark, data_dir), min_length=400, passage_words=51
    ).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_bytes",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark 10-gram, or an entire item of fewer than ten words."""
    overlap = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, partitioned by language, source and length."""
    documents = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(utf8("text"))
    )
    return assign_shards(documents, SHARD_DIMENSIONS, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base thresholds and the learned rules."""
    documents = read_corpus_table(spark, data_dir)
    rules = learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels"))
    return rules.judge(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
