"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two bigram models, fitted on a target corpus and a background corpus, share a vocabulary and a smoothing method.
A document's score is its mean loss per token under the target model minus that under the background model, so a
lower score means the document is more similar to the target.

The vocabulary and the models are never pruned, so they grow with the data and are kept in sharded tables. Their
*head*, the most frequent words and bigrams, is bounded in size and is broadcast. Texts are split into *buckets* of a
few megabytes, and each bucket deduplicates its other words and bigrams before looking them up, to avoid hot shards.

Re-tokenizing a text is much cheaper than storing or shuffling its token ids. So counting only shuffles token ids for
bigrams with a word outside the head, and scoring shuffles documents as raw text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    map_chunks,
    cache_per_worker,
    find_run_offsets,
    to_lists,
)
from faultline.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
)
from faultline.llm.parcels import Shards, pack_shard_records, flatten_array_columns
from faultline.llm.words import count_terms, mix64, hash_terms
from faultline.llm.workspace import store, stored_for_now, stored_result

# Maximum number of words in the head. Every word with a relative frequency of at least 1/N in the target is included.
MAX_BROADCAST_WORDS = 1_000_000
# A head bigram needs a relative frequency of at least 1/N, which limits the head to N bigrams.
HEAD_INVERSE_FREQUENCY = 1_000_000
PRIOR_WEIGHT = 500.0
# Used to estimate the token count, because shards are sized before tokenization.
TYPICAL_TOKEN_BYTES = 6
# Number of scoring passes. Each pass releases its shuffle files before the next one starts.
TURNS = 2

# A frequent word's id is its rank; any other word's id is its hash with the sign bit set.
# An n-gram key is one integer: the previous word's id in the high bits and the current word's id in the low bits.
# Ids that do not fit are hashed together into a negative integer.
_NO_CONTEXT, _BOUNDARY, _UNKNOWN, _FIRST_WORD = range(4)
_WORD_BITS = 32
_SIGN_BIT = -(1 << 63)
# Losses are summed as fixed-point integers, so that a score does not depend on the text's position in its batch.
_UNITS_PER_BIT = 1 << 24
_TOKENS_PER_BATCH = 250_000
_COUNT_COLUMNS = ["key", "in_target", "in_background"]
_COUNTS_SCHEMA = (
    "shard int, key array<bigint>, in_target array<bigint>, in_background array<bigint>"
)
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, key array<bigint>, count array<int>, is_target boolean"
)
_SCORES_SCHEMA = (
    f"{KEY_SCHEMA}, n_tokens bigint, target_bits double, background_bits double"
)


@dataclass(frozen=True)
class Vocabulary:
    """``frequent`` holds the broadcast word hashes; ``rare`` holds the rest as sharded ``key`` and ``count`` arrays."""

    frequent: np.ndarray
    rare: DataFrame
    size: int


@dataclass(frozen=True)
class BigramModels:
    """``counts`` holds each n-gram's ``key`` and its two counts as sharded arrays; ``head`` is the broadcast subset."""

    vocabulary: Vocabulary
    tokens: tuple[int, int]
    head: np.ndarray
    counts: DataFrame
    shards: Shards


def fit_models(
    target: DataFrame,
    background: DataFrame,
    vocabulary_rarity: int = MAX_BROADCAST_WORDS,
    head_rarity: int = HEAD_INVERSE_FREQUENCY,
) -> BigramModels:
    """Count the unigrams and bigrams in the ``text`` column of both corpora, including duplicate rows.

    Tokens are terms as defined by :func:`faultline.llm.words.hash_terms`, and each text ends with a boundary token.
    The vocabulary holds every term that occurs at least twice in the target, regardless of corpus size; all others
    map to a single unknown token in both models. The two rarity parameters control what is broadcast: they affect
    the execution plan but never the scores.
    """
    target, background = (
        df.select(text_or_empty().alias("text")) for df in (target, background)
    )
    with stored_for_now(target) as target:
        texts = target.withColumn("is_target", F.lit(True)).union(
            background.withColumn("is_target", F.lit(False))
        )
        shards = Shards.for_records(texts.sparkSession, _estimate_tokens(texts))
        vocabulary = _build_vocabulary(target, vocabulary_rarity, shards)
        counts_df = _count_grams(texts, vocabulary, shards)
    sum_exprs = (
        F.sum(F.aggregate(name, F.lit(0).cast("bigint"), lambda acc, x: acc + x))
        for name in _COUNT_COLUMNS[1:]
    )
    # Each token was counted twice: as a unigram and as the second word of a bigram.
    token_totals = tuple(
        (total or 0) // 2 for total in counts_df.agg(*sum_exprs).first()
    )
    head = _collect_head(
        counts_df,
        len(vocabulary.frequent),
        max(1, math.ceil(token_totals[1] / head_rarity)),
    )
    return BigramModels(vocabulary, token_totals, head, counts_df, shards)


@stored_result
def score_documents(
    docs: DataFrame, models: BigramModels, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return ``n_tokens``, per-token ``target_bits`` and ``background_bits``, and their difference as ``score``.

    Both models use ``P(w | v) = (count(v w) + prior_weight * P(w)) / (count(v) + prior_weight)``, with add-one
    smoothing for ``P(w)``; a model fitted on an empty corpus is uniform. A null or empty text has only the boundary
    token, long texts are not truncated, and identical texts get exactly equal scores. The result has one row per
    document, deduplicated by id and text. Rows without an id are dropped, other columns are ignored, and an empty
    input gives an empty result.
    """
    token_totals = np.array(models.tokens)[:, None]
    num_outcomes = _FIRST_WORD + models.vocabulary.size - _BOUNDARY
    spark = docs.sparkSession
    is_unigram = models.head[0] >> _WORD_BITS == _NO_CONTEXT
    frequent_index = cache_per_worker(spark, pd.Index, models.vocabulary.frequent)
    word_counts = cache_per_worker(
        spark, _index_counts_by_id, models.head[:, is_unigram]
    )
    head_lookup = cache_per_worker(spark, _Lookup, models.head[:, ~is_unigram])

    def extract_ids_and_keys(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate(
            [_token_ids(texts, frequent_index()) for texts in bucket["text"].chunks]
        )
        ngrams = _candidate_ngrams(ids)
        return ids, ngrams[~head_lookup().has(ngrams)]

    def look_up_counts(ngrams: np.ndarray, rare_lookup: _Lookup) -> np.ndarray:
        in_head, counts = head_lookup().look_up(ngrams)
        misses = np.flatnonzero(~in_head)
        counts[0, misses], counts[1, misses] = rare_lookup.look_up(ngrams[misses])[1]
        return counts

    def compute_mean_losses(ids: np.ndarray, rare_lookup: _Lookup) -> np.ndarray:
        # A word has a nonzero target count if and only if it is in the vocabulary.
        rare_counts = look_up_counts(
            _encode_ngram_keys(_NO_CONTEXT, ids[ids < 0]), rare_lookup
        )
        ids = _mask_unknown_words(ids, in_vocabulary := rare_counts[0] > 0)
        unigram_counts = word_counts().take(ids, axis=1, mode="clip")
        bigram_counts = look_up_counts(
            _encode_ngram_keys(np.roll(ids, 1), ids), rare_lookup
        )
        unigram_counts[:, np.flatnonzero(ids < 0)] = rare_counts[:, in_vocabulary]
        smoothed_counts = bigram_counts + prior_weight * (unigram_counts + 1) / (
            token_totals + num_outcomes
        )
        losses = np.log2(
            (np.roll(unigram_counts, 1, axis=1) + prior_weight) / smoothed_counts
        )
        scaled_losses = np.rint(losses * _UNITS_PER_BIT).astype(np.int64)
        offsets = _token_offsets(ids)
        return (
            np.add.reduceat(scaled_losses, offsets[:-1], axis=1)
            / np.diff(offsets)
            / _UNITS_PER_BIT
        )

    def score_bucket(
        bucket: pa.Table, ids: np.ndarray, rare_lookup: _Lookup
    ) -> pa.Table:
        offsets = _token_offsets(ids)
        batch_offsets = offsets[find_run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)]
        bits = np.hstack(
            [
                compute_mean_losses(ids[start:end], rare_lookup)
                for start, end in pairwise(batch_offsets)
            ]
        )
        key_columns = {name: bucket[name] for name in DOCUMENT_KEY}
        return pa.table(
            key_columns
            | {
                "n_tokens": np.diff(offsets),
                "target_bits": bits[0],
                "background_bits": bits[1],
            }
        )

    texts = select_keyed_texts(docs)
    buckets = Shards.for_records(spark, _estimate_tokens(texts) / TURNS)

    def run_scoring_pass(pass_index: int) -> DataFrame:
        pass_df = texts.where(
            F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(TURNS)) == pass_index
        )
        return store(
            _map_with_sharded_lookup(
                pass_df,
                buckets,
                extract_ids_and_keys,
                models.counts,
                models.shards,
                score_bucket,
                _SCORES_SCHEMA,
            )
        )

    scores_df = reduce(DataFrame.union, map(run_scoring_pass, range(TURNS))).distinct()
    return scores_df.withColumn(
        "score", F.col("target_bits") - F.col("background_bits")
    )


class _Lookup:
    """In-memory lookup table over records whose first field is a unique key."""

    def __init__(self, records: np.ndarray):
        self._keys = pd.Index(records[0])
        self._values = np.pad(records[1:], ((0, 0), (0, 1)))

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are present."""
        return self._keys.get_indexer(keys) >= 0

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present, and each key's values, defaulting to 0 for missing keys."""
        indices = self._keys.get_indexer(keys)
        return indices >= 0, self._values.take(indices, axis=1)


def _estimate_tokens(texts: DataFrame) -> float:
    return (
        texts.agg(F.sum(F.octet_length("text") / TYPICAL_TOKEN_BYTES + 1)).first()[0]
        or 0
    )


def _build_vocabulary(
    target: DataFrame, max_broadcast_words: int, shards: Shards
) -> Vocabulary:
    """Rank up to ``max_broadcast_words`` words by descending frequency, so most ids are small, and shard the rest."""
    counts_df = store(count_terms(target).where(F.col("count") >= 2))
    # Safe to collect: counts that sum to N have fewer than sqrt(2N) distinct values.
    histogram = sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    rank_offsets = sizes_to_offsets([num_words for _, num_words in histogram])
    cutoff_count = next(
        (
            count
            for (count, _), rank in zip(histogram, rank_offsets[1:], strict=True)
            if rank > max_broadcast_words
        ),
        0,
    )
    in_head = F.col("count") > cutoff_count
    head_terms = counts_df.where(in_head).toArrow()
    frequent_hashes = head_terms.sort_by(
        [("count", "descending"), ("term", "ascending")]
    )["term"].to_numpy()

    def partition_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shards.scatter(ids, key=ids, count=batch["count"].to_numpy())

    grouped_by_id = counts_df.where(~in_head).groupBy(
        F.col("term").bitwiseOR(_SIGN_BIT).alias("id")
    )
    schema = "shard int, key array<bigint>, count array<bigint>"
    return Vocabulary(
        frequent_hashes,
        grouped_by_id.agg(F.sum("count").alias("count")).mapInArrow(
            partition_by_shard, schema
        ),
        int(rank_offsets[-1]),
    )


@stored_result
def _count_grams(texts: DataFrame, vocabulary: Vocabulary, shards: Shards) -> DataFrame:
    """Return each n-gram's target and background counts, split on ``is_target`` and packed into arrays per shard."""
    frequent_index = cache_per_worker(texts.sparkSession, pd.Index, vocabulary.frequent)

    def emit_partial_counts(
        ngrams: np.ndarray, target_mask: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for is_target in (True, False):
            keys, counts = np.unique(
                ngrams[target_mask == is_target], return_counts=True
            )
            partial_counts = shards.scatter(
                keys, key=keys, count=counts.astype(np.int32)
            )
            yield partial_counts.append_column(
                "is_target", pa.repeat(is_target, partial_counts.num_rows)
            )

    def count_resolved(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = _token_ids(batch["text"], frequent_index())
        target_mask = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False),
            np.diff(_token_offsets(ids)),
        )
        ngrams = _unigram_and_bigram_keys(ids)
        return emit_partial_counts(
            ngrams[ngrams >= 0], np.tile(target_mask, 2)[ngrams >= 0]
        )

    def extract_unresolved(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = _token_ids(batch["text"], frequent_index())
        indices = _find_unresolved_bigrams(ids)
        pairs = np.column_stack([ids[indices - 1], ids[indices]])
        offsets = np.searchsorted(indices, _token_offsets(ids))
        yield pa.record_batch(
            {
                "is_target": batch["is_target"],
                "pairs": to_lists(pairs.ravel(), 2 * offsets),
            }
        )

    def extract_ids_and_keys(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        [pairs] = flatten_array_columns(bucket, "pairs")
        return pairs, _unique_keys(pairs[pairs < 0])

    def count_unresolved(
        bucket: pa.Table, pairs: np.ndarray, rare_lookup: _Lookup
    ) -> pa.Table:
        _, [target_counts] = rare_lookup.look_up(pairs[pairs < 0])
        prev_words, words = (
            _mask_unknown_words(pairs, target_counts > 0).reshape(-1, 2).T
        )
        target_mask = np.repeat(
            bucket["is_target"].to_numpy(), _list_lengths(bucket["pairs"]) // 2
        )
        is_uncounted = pairs[1::2] < 0
        ngrams = np.append(
            _encode_ngram_keys(prev_words, words),
            _encode_ngram_keys(_NO_CONTEXT, words[is_uncounted]),
        )
        return pa.Table.from_batches(
            emit_partial_counts(
                ngrams, np.append(target_mask, target_mask[is_uncounted])
            )
        )

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        ngrams, counts = flatten_array_columns(partial_counts, "key", "count")
        target_mask = np.repeat(
            partial_counts["is_target"].to_numpy(), _list_lengths(partial_counts["key"])
        )
        totals = _sum_by_ngram(
            np.stack([ngrams, counts * target_mask, counts * ~target_mask])
        )
        return pack_shard_records(
            partial_counts["shard"][0].as_py(),
            **dict(zip(_COUNT_COLUMNS, totals, strict=True)),
        )

    resolved_counts_df = map_chunks(
        texts, count_resolved, _PARTIAL_COUNTS_SCHEMA, 4 * CHUNK_BYTES
    )
    unresolved_df = map_chunks(
        texts, extract_unresolved, "is_target boolean, pairs array<bigint>"
    )
    unresolved_counts_df = _map_with_sharded_lookup(
        unresolved_df,
        shards,
        extract_ids_and_keys,
        vocabulary.rare,
        shards,
        count_unresolved,
        _PARTIAL_COUNTS_SCHEMA,
    )
    return shards.group(resolved_counts_df.union(unresolved_counts_df)).applyInArrow(
        merge_partial_counts, _COUNTS_SCHEMA
    )


def _map_with_sharded_lookup(
    df: DataFrame,
    buckets: Shards,
    extract_ids_and_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    lookup_df: DataFrame,
    shards: Shards,
    process_bucket: Callable[[pa.Table, np.ndarray, _Lookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Split rows into buckets and call ``process_bucket`` on each with the records it needs from a sharded table.

    Rows are distributed evenly, including duplicates. ``extract_ids_and_keys`` returns a bucket's token ids, which
    are also passed to ``process_bucket``, and the distinct keys to look up, in ascending order. Responses preserve
    the request order, so they can omit the keys. Missing keys return zeros.
    """
    value_columns = lookup_df.drop("shard", "key").columns

    def build_requests(bucket: pa.Table) -> pa.Table:
        _, keys = extract_ids_and_keys(bucket)
        requests = pa.table(shards.scatter(keys, key=keys))
        return requests.append_column(
            "sender", pa.repeat(bucket["shard"][0], requests.num_rows)
        )

    def serve_requests(requests: pa.Table, shard_records: pa.Table) -> pa.Table:
        _, values = _Lookup(
            np.stack(flatten_array_columns(shard_records, "key", *value_columns))
        ).look_up(*flatten_array_columns(requests, "key"))
        value_lists = (
            to_lists(field, sizes_to_offsets(_list_lengths(requests["key"])))
            for field in values
        )
        return pa.table(
            [requests["sender"], requests["shard"], *value_lists],
            ["shard", "sender", *value_columns],
        )

    def apply_responses(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        ids, keys = extract_ids_and_keys(bucket)
        records = [
            *flatten_array_columns(shards.scatter(keys, key=keys), "key"),
            *flatten_array_columns(responses.sort_by("sender"), *value_columns),
        ]
        return process_bucket(bucket, ids, _Lookup(np.stack(records)))

    bucket_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets.count)
    ).cast("int")
    # Sort first so that bucket assignment is deterministic across task retries.
    grouped_by_bucket = buckets.group(
        df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn("shard", bucket_id)
    )
    requests_df = grouped_by_bucket.applyInArrow(
        build_requests, "shard int, key array<bigint>, sender int"
    )
    response_schema = ", ".join(
        ["shard int, sender int", *(f"{name} array<bigint>" for name in value_columns)]
    )
    responses_df = (
        shards.group(requests_df)
        .cogroup(shards.group(lookup_df))
        .applyInArrow(serve_requests, response_schema)
    )
    return grouped_by_bucket.cogroup(buckets.group(responses_df)).applyInArrow(
        apply_responses, schema
    )


def _collect_head(
    counts_df: DataFrame, num_frequent_words: int, min_count: int
) -> np.ndarray:
    """Collect the counts of frequent words and of n-grams with a background count of at least ``min_count``."""
    ngrams_df = counts_df.select(F.inline(F.arrays_zip(*_COUNT_COLUMNS)))
    in_head = F.col("key").between(0, _FIRST_WORD + num_frequent_words - 1) | (
        F.col("in_background") >= min_count
    )
    return np.stack(
        [column.to_numpy() for column in ngrams_df.where(in_head).toArrow().columns]
    )


def _token_ids(texts: pa.Array, frequent_index: pd.Index) -> np.ndarray:
    """Return the id of every word, including out-of-vocabulary words, with a boundary token after each text."""
    terms, offsets = hash_terms(texts)
    ranks = frequent_index.get_indexer(terms)
    return np.insert(
        np.where(ranks < 0, terms | _SIGN_BIT, ranks + _FIRST_WORD),
        offsets[1:],
        _BOUNDARY,
    )


def _index_counts_by_id(words: np.ndarray) -> np.ndarray:
    """Return the counts of frequent words as a dense array whose columns are indexed by word id."""
    counts = np.zeros((2, words[0].max(initial=_UNKNOWN) + 1), np.int64)
    counts[:, words[0]] = words[1:]
    return counts


def _mask_unknown_words(ids: np.ndarray, in_vocabulary: np.ndarray) -> np.ndarray:
    """Replace out-of-vocabulary ids with the unknown token. ``in_vocabulary`` has one flag per negative id."""
    ids = ids.copy()
    ids[np.flatnonzero(ids < 0)[~in_vocabulary]] = _UNKNOWN
    return ids


def _find_unresolved_bigrams(ids: np.ndarray) -> np.ndarray:
    """Return the end indices of bigrams with a word outside the head, which may be out of vocabulary."""
    return np.flatnonzero((ids < 0) | np.roll(ids < 0, 1))


def _candidate_ngrams(ids: np.ndarray) -> np.ndarray:
    """Return distinct keys for non-head words and all bigrams, with each non-head word as both known and unknown."""
    indices = _find_unresolved_bigrams(ids)
    variants = (
        (word_ids, np.where(word_ids < 0, _UNKNOWN, word_ids))
        for word_ids in (ids[indices - 1], ids[indices])
    )
    pairs = [(_NO_CONTEXT, ids[ids < 0]), (np.roll(ids, 1), ids), *product(*variants)]
    return _unique_keys(np.concatenate([_encode_ngram_keys(*pair) for pair in pairs]))


def _token_offsets(ids: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(ids == _BOUNDARY) + 1)


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[find_run_offsets(keys)[:-1]]


def _unigram_and_bigram_keys(ids: np.ndarray) -> np.ndarray:
    """Return the unigram key of each token, followed by the key of the bigram ending at each token."""
    return np.concatenate(
        [_encode_ngram_keys(_NO_CONTEXT, ids), _encode_ngram_keys(np.roll(ids, 1), ids)]
    )


def _encode_ngram_keys(prev_words: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    prev_words = np.broadcast_to(prev_words, words.shape)
    keys = prev_words << _WORD_BITS | words
    overflow_indices = np.flatnonzero((prev_words | words) >> (_WORD_BITS - 1))
    keys[overflow_indices] = (
        mix64(mix64(prev_words[overflow_indices]) + words[overflow_indices]) | _SIGN_BIT
    )
    return keys


def _sum_by_ngram(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(records[0]), axis=1)
    starts = find_run_offsets(records[0])[:-1]
    return np.vstack([records[0, starts], np.add.reduceat(records[1:], starts, axis=1)])
