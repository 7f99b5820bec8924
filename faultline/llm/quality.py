"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Requires no shuffle and runs no Python on the executors. The rules follow those published for the Gopher corpus
(Rae et al., 2021), with thresholds loose enough for short texts and for English, German, French and Spanish.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.documents import (
    WHITESPACE_CHAR_CLASS,
    bind,
    text_or_empty,
    with_struct_fields,
    split_into_words,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au avec pas
    el y los se del las por con no una para su es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A text passes if ``measure / per`` is between ``low`` and ``high`` percent, inclusive.

    Without ``per``, the thresholds apply to the raw metric. Texts with fewer than ``from_words`` words always pass.
    """

    name: str
    measure: str
    per: str | None = None
    low: int | None = None
    high: int | None = None
    from_words: int = 0

    def broken(self) -> Column:
        """Return whether a row's metrics violate the rule. Integer arithmetic keeps the thresholds exact."""
        value = F.col(self.measure) * 100
        denominator = F.col(self.per) if self.per else F.lit(100)
        too_low = F.lit(False) if self.low is None else value < denominator * self.low
        too_high = (
            F.lit(False) if self.high is None else value > denominator * self.high
        )
        return (F.col("n_words") >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=20),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=200, high=1200),
    QualityRule("symbols", "n_symbols", per="n_words", high=10),
    QualityRule(
        "few_letters", "n_letterless_words", per="n_words", high=40, from_words=25
    ),
    QualityRule("shouting", "n_capital_words", per="n_words", high=50),
    QualityRule("stuttering", "n_echo_words", per="n_words", high=50),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=4, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=50),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", high=90, from_words=50
    ),
    QualityRule(
        "unfinished_lines", "n_ellipsis_lines", per="n_lines", high=30, from_words=50
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics from :func:`compute_text_metrics`, the names of the ``failed_rules``, and a ``kept`` flag.

    Each row is evaluated only on its full text, so duplicate rows get the same result, other columns may be null,
    and empty input gives an empty result. A null or empty text has all metrics at 0 and fails ``too_short``.
    Thresholds are inclusive. The added columns overwrite existing columns of the same name.
    """
    with_metrics = with_struct_fields(
        docs, compute_text_metrics(text_or_empty(), stop_words)
    )
    failures = F.array(*(F.when(rule.broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    evaluated = with_metrics.withColumn("failed_rules", F.array_compact(failures))
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def compute_text_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can reference. Blank lines are not counted.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_echo_words`` counts words equal to the previous word,
    and ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once in the text.
    """
    stop_word_forms = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def count_matching_words(pattern: str) -> Column:
        return F.regexp_count(
            text,
            F.lit(
                f"(?<![^{WHITESPACE_CHAR_CLASS}]){pattern}(?![^{WHITESPACE_CHAR_CLASS}])"
            ),
        )

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letterless_words": count_matching_words(
                rf"[^\p{{L}}{WHITESPACE_CHAR_CLASS}]++"
            ),
            "n_capital_words": count_matching_words(
                rf"\p{{Lu}}{{2}}[^\p{{Ll}}{WHITESPACE_CHAR_CLASS}]*+"
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣▪]\s"),
            "n_ellipsis_lines": F.regexp_count(
                text, F.lit(r"[.…](?<=…|\.\.\.)[^\S\n]*+(?![^\n])")
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHAR_CLASS}]")
    )
    return bind(
        split_into_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by duplicate windows of ``REPEAT_WINDOW`` words.

    Sorting makes duplicates adjacent, so the cost stays near linear even for long, repetitive texts. All windows are
    first sorted as integers, with a hash in the upper half and the start index in the lower. Only windows that share
    a hash are then sorted and compared as text.
    """

    def find_duplicates(entries: Column, key_fn: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, i: Column) -> Column:
                matches_prev, matches_next = (
                    key_fn(F.get(sorted_entries, i + step)) == key_fn(entry)
                    for step in (-1, 1)
                )
                return matches_prev | matches_next

            return F.filter(sorted_entries, is_duplicate)

        return bind(F.sort_array(entries), keep_adjacent_duplicates)

    def encode_window(word: Column, start: Column) -> Column:
        next_words = (
            F.get(words, start + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(start)

    def decode_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    # The trailing windows of a text are each truncated to a different length, so they are never duplicates.
    candidates = find_duplicates(
        F.transform(words, encode_window), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = find_duplicates(
        F.transform(candidates, decode_window), lambda window: window["text"]
    )
    return bind(F.sort_array(duplicates["start"]), count_covered_words)
