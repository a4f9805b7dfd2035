"""Document-level text statistics for quality filtering."""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import batched

import ahocorasick
from pyspark.sql import DataFrame

from callplan.llm.columns import utf8, expand_struct
from callplan.llm.spans import total_span_length, merge_spans
from callplan.llm.tasks import WorkerSingleton, document_udf

# ASCII character sets used for the character ratios.
SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
}

REPEAT_WINDOW = 8

# Count distinct words per window of this many words, since a whole-text ratio would fall as the text gets longer.
DIVERSITY_WINDOW = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_flagged",
)
RATIO_COLUMNS = (
    "mean_word_length",
    "symbol_share",
    "dup_line_share",
    "repeat_word_share",
    "distinct_word_share",
    "stutter_share",
    "flagged_share",
    *CHARACTER_CLASSES,
)


class TextStatsCalculator:
    """Computes ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` from the UTF-8 bytes of a text."""

    def __init__(self, flagged_stems: Sequence[str]):
        self._stems = ahocorasick.Automaton()
        for stem in flagged_stems:
            self._stems.add_word(f" {stem}", len(stem))
        self._stems.make_automaton()

    def __call__(self, text: bytes) -> dict[str, float]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        normalized = b" ".join([b"", *words]).decode()
        counts = {
            "n_words": len(words),
            "word_chars": len(normalized) - len(words),
            "n_symbols": _count_matching_bytes(text, SYMBOLS),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_flagged": (
                len(
                    {
                        end - length
                        for end, length in self._stems.iter(normalized.lower())
                    }
                )
                if self._stems
                else 0
            ),
        }
        n_words = len(words) or 1
        n_lines = len(lines) or 1
        n_chars = counts["word_chars"] or 1
        return counts | {
            "mean_word_length": counts["word_chars"] / n_words,
            "symbol_share": counts["n_symbols"] / n_chars,
            "dup_line_share": counts["n_dup_lines"] / n_lines,
            "repeat_word_share": counts["n_repeat_words"] / n_words,
            "distinct_word_share": sum(
                len(set(window)) for window in batched(words, DIVERSITY_WINDOW)
            )
            / n_words,
            "stutter_share": sum(map(bytes.__eq__, words, words[1:])) / n_words,
            "flagged_share": counts["n_flagged"] / n_words,
            **{
                name: _count_matching_bytes(text, charset) / n_chars
                for name, charset in CHARACTER_CLASSES.items()
            },
        }


def with_statistics(
    documents: DataFrame, flagged_stems: Sequence[str] = (), text_column: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``. All are 0 for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs
    more than once in the text. ``n_flagged`` counts words that start with one of the lowercase ``flagged_stems``.
    ``stutter_share`` is the fraction of words that equal the previous word.
    """
    calculator = WorkerSingleton(
        documents.sparkSession, TextStatsCalculator, list(flagged_stems)
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in RATIO_COLUMNS),
        ]
    )
    return expand_struct(
        documents,
        document_udf(lambda text: calculator.get()(text), schema)(utf8(text_column)),
    )


def _count_matching_bytes(text: bytes, charset: bytes) -> int:
    return len(text) - len(text.translate(None, charset))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    return total_span_length(
        merge_spans(
            (start, start + REPEAT_WINDOW)
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
        )
    )
