"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's documents and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, recomputing
``n_chars`` when text is removed. See the operators in ``callplan.llm`` for how nulls, duplicate rows and
empty tables are handled. Stages can also run standalone, so each one limits the session's Arrow batch
size.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from callplan.llm.decontamination import decontaminate
from callplan.llm.line_dedup import drop_repeated_lines
from callplan.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from callplan.llm.quality import learn_quality_rules
from callplan.llm.queries import build_packing_layout, read_corpus_table
from callplan.llm.tasks import limit_arrow_batch_size
from callplan.session import build_session
from callplan.sources.files import Folder
from callplan.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or rejected by a learned rule."""
    limit_arrow_batch_size(spark)
    return learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
        docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occur earlier in the corpus, and drop documents that become empty."""
    limit_arrow_batch_size(spark)
    return _update_char_count(drop_repeated_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words are always kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    limit_arrow_batch_size(spark)
    return _update_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, and return the chunks with their IDs and positions."""
    limit_arrow_batch_size(spark)
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is written as Parquet to ``<output>/<stage name>`` and read back by the next stage.
    ``output`` defaults to a new directory under the shared checkpoint directory.

    With ``resume``, output from a previous run on the same data is reused up to the first incomplete
    stage. Nothing is overwritten: the run fails if a directory already exists for any remaining stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output}/{name}"
        resume = resume and Folder(spark, path).has("_SUCCESS")
        logger.info("%s stage %s in %s", "reusing" if resume else "writing", name, path)
        if not resume:
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that are finished in that folder",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume)
