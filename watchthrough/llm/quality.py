"""Rule-based quality filtering. Threshold rules are compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.llm.text import WORD_PATTERN, let, null_to_empty

# The most frequent function words of English, German, Spanish and French, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or but you we
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
    de la que el en y a los se del las un por con no una su para es al lo como más
    de la le et les des en un du une que est pour qui dans par sur au pas avec ne il ce
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A range check that passes if ``count``, optionally divided by ``per``, is between ``low`` and ``high``."""

    name: str
    count: str
    per: str | None = None
    low: float = -inf
    high: float = inf

    def __post_init__(self):
        if self.count not in COUNT_COLUMNS or self.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} must use counts out of {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self) -> Column:
        value = F.try_divide(self.count, self.per) if self.per else F.col(self.count)
        return ~value.between(self.low, self.high)


BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", low=3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each ``text`` and add ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` (true if no rule failed).

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` the non-blank lines and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.

    Rows are evaluated independently, with no shuffle or Python UDF, so duplicate rows get identical results.
    Null text is treated as empty: its counts are 0, and a ratio with a zero denominator fails no rule.
    Thresholds are inclusive, long texts are not truncated, and empty input produces empty output.
    Input columns are preserved unless an output column has the same name.
    """
    # Use a generator so the counts are computed once per row, regardless of downstream filters or projections.
    counts = F.inline_outer(F.array(_compute_counts(null_to_empty("text"), stop_words)))
    failed_rules = F.array(
        *(F.when(rule.is_broken(), rule.name) for rule in rules)
    ).cast("array<string>")
    return (
        documents.drop(*COUNT_COLUMNS)
        .select("*", counts)
        .withColumn("failed_rules", F.array_compact(failed_rules))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using a sort to keep the cost near linear on very long texts.

    Integers sort much faster than strings, so each n-gram is first encoded as a hash with its position in
    the low bits. Only n-grams with colliding hashes are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("at")
        )

    def count_covered_words(mask: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
        hashes = F.transform(
            starts, lambda start: F.xxhash64(*get_ngram(start)).bitwiseOR(mask) - start
        )
        collisions = _filter_duplicates_by_key(
            hashes, lambda value: value.bitwiseOR(mask)
        )
        candidates = F.transform(
            collisions, lambda value: (value.bitwiseOR(mask) - value).cast("int")
        )
        duplicates = _filter_duplicates_by_key(
            F.transform(candidates, to_ngram_struct), lambda ngram: ngram["text"]
        )
        spans = F.transform(
            duplicates,
            lambda ngram: F.sequence(ngram["at"], ngram["at"] + (REPEAT_WINDOW - 1)),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    position_mask = F.pow(2.0, F.ceil(F.log2(F.size(words)))).cast("long") - 1
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(position_mask, count_covered_words)
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: key(value).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
