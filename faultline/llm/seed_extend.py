"""Substring deduplication by seed and extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects about one anchor per seven words.
2. Each occurrence of an anchor is joined only to its earliest occurrence, avoiding an all-pairs join. A passage
   shared by a million documents costs a million comparisons, which salting distributes across many tasks.
3. The match is extended word by word in both directions, and kept if it reaches the length threshold.
4. A window that differs from the earliest occurrence may still duplicate another one. All its duplicates differ from
   the earliest occurrence in the same way, so these few windows are compared with each other by digest.
5. Overlapping or adjacent matches are merged into maximal repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.documents import DOCUMENT_KEY, bind
from faultline.llm.repeats import remove_spans, merge_repeated_spans, find_shared_seeds
from faultline.llm.skew import salted_join
from faultline.llm.workspace import stored_result

MIN_WORDS = 20
ANCHOR_WORDS = 8


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the :func:`find_repeats` spans from ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Every row is returned, and empty input gives empty output. Null, empty and short texts and rows without an id are
    unchanged; long texts are searched in full. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Other columns pass through, including nulls,
    unless an added column has the same name.
    """
    return remove_spans(docs, find_repeats(docs, min_words, anchor_words))


@stored_result
def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return the maximal word spans covered by windows of ``min_words`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Spans are zero-based, from
    ``start_word`` (inclusive) to ``end_word`` (exclusive). ``anchor_words`` affects performance, not the result.
    """
    anchors = find_shared_seeds(docs, min_words, anchor_words)
    sources = anchors.filter("earliest").select(
        "seed", F.struct("before", "after").alias("source")
    )
    pairs = salted_join(
        anchors.filter("not earliest"), sources, "seed", [*DOCUMENT_KEY, "position"]
    )
    lengths = F.struct(
        _match_length("before", backwards=True).alias("left"),
        _match_length("after").alias("right"),
    )
    match_result = F.transform(
        F.array(lengths), lambda x: _evaluate_match(x["left"], x["right"], min_words)
    )
    return merge_repeated_spans(
        pairs.select(*DOCUMENT_KEY, F.inline(match_result)), min_words
    )


def _split_context(context: Column) -> Column:
    return F.array_remove(F.split(context, " "), "")


def _match_length(side: str, backwards: bool = False) -> Column:
    """Count the consecutive words on one side of the anchor that match its source, starting at the anchor."""
    current = F.col(side)
    source = F.col("source")[side]
    word_arrays = [
        F.reverse(_split_context(text)) if backwards else _split_context(text)
        for text in (current, source)
    ]
    word_matches = F.zip_with(
        *word_arrays, lambda word, source_word: word.eqNullSafe(source_word)
    )
    first_mismatch = F.array_position(F.array_append(word_matches, False), False)
    return F.when(current == source, F.col(f"n_{side}")).otherwise(first_mismatch - 1)


def _evaluate_match(left: Column, right: Column, min_words: int) -> Column:
    """Return the match's span if it is long enough, and the anchor's windows that extend beyond the match."""
    position = F.col("position")
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    start_word = position - left
    end_word = position + right
    starts = F.sequence(position - n_before, position + n_after - min_words)
    unmatched_starts = F.filter(
        starts, lambda start: (start < start_word) | (start + min_words > end_word)
    )

    def hash_window(words: Column, start: Column) -> Column:
        window = F.concat_ws(
            " ",
            F.slice(words, (start - position + n_before + 1).cast("int"), min_words),
        )
        return F.struct(
            start.alias("start"),
            F.unhex(F.sha2(window, 256)).substr(1, 16).alias("digest"),
        )

    context = _split_context(F.concat("before", "after"))
    open_windows = bind(
        context,
        lambda words: F.transform(
            unmatched_starts, lambda start: hash_window(words, start)
        ),
    )
    return F.struct(
        F.when(left + right >= min_words, start_word).alias("start_word"),
        end_word.alias("end_word"),
        F.when(left + right < n_before + n_after, open_windows)
        .otherwise(F.array())
        .alias("open"),
    )
