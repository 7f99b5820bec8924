"""Token counts cached by content digest, so that no text is tokenized twice by the same tokenizer.

The cache is an append-only Parquet table of ``content`` digests and their ``n_tokens``, partitioned by ``tokenizer``
digest. Concurrent or repeated runs may append duplicate entries, which is harmless.
"""

import hashlib
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faultline.llm.batches import chunked_udf, from_binary, cache_per_worker
from faultline.llm.documents import text_or_empty
from faultline.llm.skew import salted_join
from faultline.llm.tokenizing import (
    ID_BYTES,
    FragmentEncoder,
    LibraryEncoder,
    pack_lists,
)
from faultline.llm.workspace import store, stored_result
from faultline.sources.storage import Storage

CACHE_SCHEMA = "content binary, n_tokens bigint"
MAX_BROADCAST_MISSES = 100_000
# The marker that SentencePiece substitutes for a space.
_SPACE_MARK = "▁"


@stored_result
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_folder: str,
    max_broadcast_misses: int = MAX_BROADCAST_MISSES,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens``, and whether the count was already ``cached``.

    A ``.model`` file is loaded with SentencePiece, any other with the tokenizers library. No special tokens are added,
    and long texts are not truncated. A null or empty text has zero bytes and tokens. Duplicate rows and rows without
    an id are preserved, and identical texts are tokenized once. Other columns are ignored, and empty input gives
    empty output.
    """
    spark = docs.sparkSession
    counter = _TokenCounter(tokenizer_file)
    partition_path = f"{cache_folder}/tokenizer={counter.digest}"
    Storage(spark, partition_path).make_folder(partition_path)
    cache = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(partition_path)
        .dropDuplicates(["content"])
    )

    text = counter.normalise(text_or_empty())
    digest = F.unhex(F.sha2(text, 256)).alias("content")
    digests = store(
        docs.select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
            digest,
        )
    )
    cache_lookup = store(
        digests.groupBy("content").count().join(cache, "content", "left")
    )
    counts = (
        cache_lookup.filter("n_tokens is not null")
        .drop("count")
        .withColumn("cached", F.lit(True))
    )

    misses = cache_lookup.filter("n_tokens is null").select("content")
    if n_misses := misses.count():
        texts = docs.select(digest, text.alias("text"))
        # Both branches deduplicate map-side before a single shuffle. Broadcasting misses avoids shuffling cache hits.
        if n_misses <= max_broadcast_misses:
            texts = texts.join(
                F.broadcast(misses), "content", "left_semi"
            ).dropDuplicates(["content"])
        else:
            texts = texts.dropDuplicates(["content"]).join(misses, "content")
        new_counts = store(
            texts.select(
                "content", counter.count(spark, F.col("text")).alias("n_tokens")
            )
        )
        new_counts.hint("rebalance").write.mode("append").parquet(partition_path)
        counts = counts.union(new_counts.withColumn("cached", F.lit(False)))
    return salted_join(
        digests, counts, "content", ["doc_id"], cache_lookup.drop("n_tokens")
    ).drop("content")


class _TokenCounter:
    """Counts tokens using a tokenizer file. ``digest`` is a hash of the file's content and the library version."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_bytes()
        self._in_pieces = tokenizer_file.endswith(".model")
        library = "sentencepiece" if self._in_pieces else "tokenizers"
        self.digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + self._definition
        ).hexdigest()

    def normalise(self, text: Column) -> Column:
        """Canonicalise texts that the tokenizer treats as identical. Further normalisation would change the counts."""
        text = F.make_valid_utf8(text)
        if self._in_pieces and _supports_word_splitting(
            SentencePieceProcessor(model_proto=self._definition)
        ):
            return F.replace(text, F.lit(_SPACE_MARK), F.lit(" "))
        return text

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Count the tokens in a normalised text."""
        encoder = cache_per_worker(
            spark,
            _load_piece_encoder if self._in_pieces else LibraryEncoder,
            self._definition,
        )
        return chunked_udf(
            lambda texts: pc.divide(pc.binary_length(encoder()(texts)), ID_BYTES),
            "bigint",
        )(text)


def _load_piece_encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a SentencePiece encoder that works per word if the model supports it, and per text otherwise."""
    model = SentencePieceProcessor(model_proto=definition, num_threads=1)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pack_lists(model.encode(texts.to_numpy(zero_copy_only=False).tolist()))

    if not _supports_word_splitting(model):
        return encode_batch

    # Strip each fragment's leading space, since the model prepends its own.
    encode_fragments = FragmentEncoder(
        lambda words: encode_batch(pc.utf8_slice_codeunits(words.view(pa.string()), 1))
    )

    def encode_by_word(texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        split_mask = data == ord(" ")
        split_mask[1:] &= data[:-1] != ord(" ")
        split_mask[offsets[1:] - 1] = False
        return encode_fragments(data, offsets, split_mask)

    return encode_by_word


def _supports_word_splitting(model: SentencePieceProcessor) -> bool:
    """Return whether normalisation only escapes spaces and prepends one, and no piece crosses a word boundary."""
    probe = "  A\t\n ﬁ e\u0301\u00a0\u200b\x01 "
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    only_escapes_spaces = model.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARK
    )
    return only_escapes_spaces and not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
