"""Filter documents with interpretable threshold rules learned from labelled examples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    xxhash64,
)

from callplan.llm.columns import text_or_empty
from callplan.llm.decision_list import RuleLearner, DecisionList
from callplan.llm.text_statistics import RATIO_COLUMNS, with_statistics
from callplan.sources.scratch import materialize

# Base thresholds, applied regardless of the rules: minimum word count and maximum percentage of words in repeated runs.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# A stem is a word prefix. It is flagged if it reaches this support and precision for the toxic class.
STEM_LENGTHS = range(4, 11)
STEM_SUPPORT, STEM_PRECISION = 6, 0.9


@dataclass(frozen=True)
class QualityRules:
    """Document rejection rules and the word stems counted by their ``flagged`` statistics."""

    decisions: DecisionList = DecisionList()
    flagged_stems: tuple[str, ...] = ()

    def judge(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the text statistics, ``base_failed``, the first ``rule`` that rejects the row (or null) and ``kept``.

        Each row is evaluated independently on its full text, without a shuffle, so ids and duplicates have no effect.
        Null or empty text fails the minimum word count. Existing columns are preserved unless an output replaces them.
        """
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        checks = {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "rule": self.decisions.first_match(),
        }
        evaluated = with_statistics(
            documents, self.flagged_stems, text_column
        ).withColumns(checks)
        return evaluated.withColumn("kept", ~col("base_failed") & isnull("rule"))

    def filter(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with their original columns."""
        wrapped = documents.select(
            struct("*").alias("row"), col(text_column).alias("text")
        )
        return self.judge(wrapped).where("kept").select("row.*")


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 2_000,
    learner: RuleLearner = RuleLearner(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityRules:
    """Learn rules that reject documents labelled ``quality`` 0 or, if ``labels`` has that column, ``toxic`` 1.

    The training set is the ``max_examples`` labelled documents with the smallest id hashes; only their
    statistics are collected to the driver. Rules use only ratio features, to avoid penalizing long documents.
    The model keeps the ``max_stems`` flagged stems that are most frequent in toxic examples.

    A null label is ignored for its class, and conflicting labels resolve to the worse one. Null ids and
    labels without a matching document are ignored; duplicate ids resolve to the lexicographically greatest text.
    An empty training set produces no rules, so only the base thresholds apply.
    """
    toxic = col("toxic") if "toxic" in labels.columns else lit(None)
    labels_by_id = labels.groupBy(col(id_column).alias("id")).agg(
        (1 - F.min(col("quality").cast("double"))).alias("low_quality"),
        F.max(toxic.cast("double")).alias("toxic"),
    )
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    matched_labels = labels_by_id.join(texts.select("id").distinct(), "id")
    sampled_labels = matched_labels.orderBy(
        xxhash64("id", lit(learner.seed)), "id"
    ).limit(max_examples)
    labelled = texts.join(broadcast(sampled_labels), "id")
    examples = materialize(
        labelled.groupBy(*labels_by_id.columns).agg(F.max("text").alias("text"))
    )

    stems = _learn_toxic_stems(examples, max_stems)
    features = with_statistics(examples, stems).select(
        *labels_by_id.columns, *RATIO_COLUMNS
    )
    training_data = features.toArrow().sort_by("id").to_pandas()
    targets = {
        "low quality": training_data["low_quality"],
        "toxic": training_data["toxic"],
    }
    return QualityRules(
        learner.learn(training_data[list(RATIO_COLUMNS)], targets), stems
    )


def _learn_toxic_stems(examples: DataFrame, max_stems: int) -> tuple[str, ...]:
    prefix_pattern = lit(rf"(?<!\S)\p{{L}}{{{STEM_LENGTHS[0]},{STEM_LENGTHS[-1]}}}")
    words = array_distinct(regexp_extract_all(lower("text"), prefix_pattern, 0))
    occurrences = examples.where("toxic IS NOT NULL").select(
        "toxic", explode(words).alias("word")
    )
    by_word = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("all")
    )
    stem = explode(
        array_distinct(array([substring("word", 1, length) for length in STEM_LENGTHS]))
    )
    totals = (F.sum(name).alias(name) for name in ("toxic", "all"))
    by_stem = by_word.withColumn("stem", stem).groupBy("stem").agg(*totals)
    flagged = by_stem.where(
        (col("toxic") >= STEM_SUPPORT) & (col("toxic") >= STEM_PRECISION * col("all"))
    )
    return tuple(
        sorted(
            row.stem for row in flagged.orderBy(desc("toxic"), "stem").take(max_stems)
        )
    )
