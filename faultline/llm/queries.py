"""Queries that run each corpus operator with its production parameters on a full table in a data directory.

Texts and token ids are reported as digests, so that runs can be compared without storing another copy of the corpus.
Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    bpe,
    jaccard,
    lm_scoring,
    packing,
    quality,
    seed_extend,
    suffix_array,
    token_counts,
)
from faultline.llm.documents import (
    filter_by_doc_ids,
    read_documents,
    text_or_empty,
    split_into_words,
)
from faultline.llm.tokenizing import tokenizer_path
from faultline.llm.workspace import store
from faultline.sources.scratch import new_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
CONTEXT_LIMIT = 4096


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus, and summarise the result per document."""
    return _summarise_removed_spans(
        seed_extend.remove_repeats(read_documents(spark, sf_dir))
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that occur earlier in the corpus, and summarise the result per document."""
    return _summarise_removed_spans(
        suffix_array.remove_repeats(read_documents(spark, sf_dir))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails a base rule, and whether it passes all rules."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.apply_quality_rules(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    groups = jaccard.similarity_groups(read_documents(spark, sf_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def document_token_counts(
    spark: SparkSession, sf_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a fresh cache by default."""
    cache_folder = cache_folder or new_scratch_folder(spark, "token-cache")
    counts = token_counts.count_tokens(
        read_documents(spark, sf_dir), tokenizer_path(COUNTING_TOKENIZER), cache_folder
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, sf_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.assign_slots(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and non-toxic, relative to the whole corpus."""
    docs = read_documents(spark, sf_dir)
    target_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        "quality = 1 and toxic = 0"
    )
    models = lm_scoring.fit_models(
        target=filter_by_doc_ids(docs, target_labels), background=docs
    )
    return lm_scoring.score_documents(docs, models).drop("variant")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    round_tripped = bpe.decode_ids(
        bpe.encode_texts(read_documents(spark, sf_dir), tokenizer), tokenizer
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    # Each task runs two Python workers here, and materializing with store() gives them smaller batches.
    return store(round_tripped.select("doc_id", "n_tokens", *digests))


def _summarise_removed_spans(deduplicated: DataFrame) -> DataFrame:
    text_digest = F.sha2(
        F.concat_ws(" ", split_into_words(text_or_empty())), 256
    ).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        text_digest,
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    )
