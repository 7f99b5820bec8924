"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

In best-fit decreasing (Ding et al., ICML 2024), pieces of equal length are interchangeable, as are sequences with equal
remaining capacity. It can therefore run on counts (Krell et al., 2021): the histogram has at most ``max_tokens`` rows,
regardless of corpus size. The plan assigns a slot to the k-th piece of each length, and pieces are joined to it by
length and rank.
"""

import bisect
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.documents import unused_column_name, text_or_empty
from faultline.llm.tokenizing import ID_BYTES, library_encoder, pack_ids
from faultline.llm.workspace import store
from faultline.operators.ordering import with_global_position

MAX_TOKENS = 2048


class PackingRun(NamedTuple):
    """Assigns ``count`` equal-length pieces from ``first_rank`` on to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and assign each piece a slot with :func:`assign_slots`."""
    return assign_slots(
        split_into_pieces(docs, tokenizer_file, end_id, max_tokens), max_tokens
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``token_ids``. Long texts are
    never truncated, and a null or empty text yields one piece containing only the end id. Duplicate rows and rows with
    a null id each get their own pieces. Other columns are ignored, and empty input gives an empty result.
    """
    encode = library_encoder(docs.sparkSession, tokenizer_file)
    terminated_ids = F.concat(
        encode(F.make_valid_utf8(text_or_empty())), F.lit(pack_ids([end_id]))
    )
    encoded = docs.select("doc_id", terminated_ids.alias("ids"))
    piece_bytes = max_tokens * ID_BYTES
    last_piece = F.floor((F.octet_length("ids") - 1) / piece_bytes).cast("int")
    piece = F.col("piece")
    ids = F.col("ids").substr(piece * piece_bytes + 1, F.lit(piece_bytes))
    return encoded.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        (piece.cast("bigint") * max_tokens).alias("start"),
        (F.octet_length(ids) / ID_BYTES).cast("bigint").alias("length"),
        ids.alias("token_ids"),
    )


def assign_slots(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are assigned slots in order of id and piece, nulls first; tied rows still get distinct
    slots. A null or out-of-range length raises ``ValueError``. Other columns pass through, unless overwritten by an
    added column of the same name.
    """
    row_id_col = unused_column_name(pieces, "row")
    slot_col = unused_column_name(pieces, "slot")
    pieces = store(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(
        pieces.select(valid_length.alias("length")).groupBy("length").count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_tokens}"
        )

    # Rank with one global sort, which avoids skew by spreading a common length across as many tasks as needed.
    sort_columns = ["length", "doc_id", "piece", "row"]
    ranked = with_global_position(
        pieces.select("length", "doc_id", "piece", row_id_col).toDF(*sort_columns),
        sort_columns,
    )
    index_in_run = F.col("position") - F.col("shorter") - F.col("first_rank")
    plan = F.broadcast(_build_plan_table(pieces, histogram, max_tokens))
    assigned = ranked.join(plan, "length").filter(
        (index_in_run >= 0) & (index_in_run < F.col("count"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_run, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index_in_run % F.col("per_sequence") * F.col(
        "length"
    )
    slots = assigned.select(
        F.col("row").alias(row_id_col), F.array(sequence_id, offset).alias(slot_col)
    )
    packed = pieces.join(slots, row_id_col).withColumns(
        {"sequence_id": F.col(slot_col)[0], "offset": F.col(slot_col)[1]}
    )
    return packed.drop(row_id_col, slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )


def plan_best_fit(histogram: Mapping[int, int], max_tokens: int) -> list[PackingRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same assignment history form one *bin group*: (remaining capacity, first id, count). Each length
    splits at most one group into three, so the plan's size depends only on ``max_tokens``.
    """
    runs: list[PackingRun] = []
    bin_groups = [(max_tokens, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            capacity, first_id, n_bins = bin_groups.pop(
                bisect.bisect_left(bin_groups, (length,))
            )
            # The best-fitting sequence remains the best fit until it is full, so assign it as many pieces as possible.
            per_sequence = min(capacity // length, n_remaining)
            n_used = min(n_bins, n_remaining // per_sequence)
            runs.append(
                PackingRun(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_id,
                    per_sequence,
                    max_tokens - capacity,
                )
            )
            n_assigned += n_used * per_sequence
            bisect.insort(
                bin_groups, (capacity - per_sequence * length, first_id, n_used)
            )
            if n_used < n_bins:
                bisect.insort(
                    bin_groups, (capacity, first_id + n_used, n_bins - n_used)
                )
    return runs


def _build_plan_table(
    pieces: DataFrame, histogram: Mapping[int, int], max_tokens: int
) -> DataFrame:
    """Return one row per run, with the count of ``shorter`` pieces to convert global positions to per-length ranks."""
    lengths = sorted(histogram)
    shorter_counts = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0), strict=False)
    )
    rows = [
        run._asdict() | {"shorter": shorter_counts[run.length]}
        for run in plan_best_fit(histogram, max_tokens)
    ]
    schema = pa.schema((name, pa.int64()) for name in (*PackingRun._fields, "shorter"))
    return pieces.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
