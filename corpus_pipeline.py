"""Build packed training sequences from raw documents: quality filtering, fuzzy and substring deduplication, packing.

Each stage consumes the full output of the previous one. Its result is written as Parquet to shared storage and read
back, so executor loss only recomputes the current stage. All stages except the last preserve their input columns,
including extra ones, and empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import jaccard, packing, quality, seed_extend
from faultline.llm.documents import read_documents
from faultline.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from faultline.llm.tokenizing import tokenizer_path
from faultline.llm.workspace import store
from faultline.session import build_session
from faultline.sources.scratch import scratch_scope


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out rows whose full text fails a quality rule, including null and empty texts.

    Other columns may be null, duplicate rows get the same result, and thresholds are inclusive.
    """
    evaluated_df = quality.apply_quality_rules(
        docs.select("text", F.struct("*").alias("row"))
    )
    return evaluated_df.filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on full text, keeping the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null or empty texts and rows with a null id never match as near duplicates and
    are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans seen earlier in the same text or in a document with a smaller id, and update ``n_chars``.

    Documents with all words removed are dropped. Rows with no words removed are unchanged, including null or empty
    texts and rows with a null id. Duplicate rows get the same result.
    """
    deduped_df = seed_extend.remove_repeats(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        ),
    }
    columns = [
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    ).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 2048 tokens.

    All rows are packed, including duplicates and rows with a null id. Long texts are split into multiple chunks, a
    null or empty text yields only the end-of-document id, and columns other than id and text are ignored.
    """
    return packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up intermediate tables after writing the output."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
