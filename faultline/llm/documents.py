"""Document keys, and helpers for joining results back to the input rows.

Operators that compare documents key them by ``doc_id`` and ``variant``, a hash of the text. Duplicate rows are
therefore the same document, while an id with two different texts is two documents, ordered by variant.
Rows with a null id cannot be referenced and are excluded from comparisons.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_KEY = ["doc_id", "variant"]
KEY_SCHEMA = "doc_id bigint, variant bigint"
MAX_BROADCAST_IDS = 1_000_000

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a data folder."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def variant() -> Column:
    """Return the text hash that distinguishes documents with the same id."""
    return F.xxhash64(text_or_empty())


def split_into_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHAR_CLASS}]+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the UTF-8 bytes (``text``) of each row with a non-null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        variant().alias("variant"),
        text_or_empty().cast("binary").alias("text"),
    )


def filter_by_doc_ids(
    docs: DataFrame, doc_ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi join on ``doc_id``. The ids are counted and, if few enough, broadcast to avoid shuffling the texts."""
    ids = doc_ids.select("doc_id")
    return docs.join(
        F.broadcast(ids) if ids.count() <= max_broadcast_ids else ids,
        "doc_id",
        "left_semi",
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is produced by a generator expression, so it is evaluated once per row regardless of downstream filters.
    """
    temp_col = unused_column_name(df, "fields")
    return _flatten_struct(
        df.withColumn(temp_col, F.explode(F.array(struct_col))), temp_col, skip=[]
    )


def join_on_document_key(
    docs: DataFrame, attributes: DataFrame, once: bool = False
) -> DataFrame:
    """Left join ``attributes`` (at most one row per key), replacing existing columns with the same names.

    The added columns are null for unmatched rows. With ``once``, the result is deduplicated by document key.
    """
    variant_col = unused_column_name(docs, "variant")
    temp_col = unused_column_name(docs, "facts")
    df = docs.withColumn(variant_col, variant())
    if once:
        df = df.dropDuplicates(["doc_id", variant_col])
    join_condition = (F.col("doc_id") == F.col(temp_col)["doc_id"]) & (
        F.col(variant_col) == F.col(temp_col)["variant"]
    )
    # Attributes grow with the corpus and file sizes underestimate them, so the hint also prevents a broadcast join.
    joined = df.join(
        attributes.select(F.struct("*").alias(temp_col)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    return _flatten_struct(joined.drop(variant_col), temp_col, skip=DOCUMENT_KEY)


def _flatten_struct(df: DataFrame, struct_name: str, skip: list[str]) -> DataFrame:
    fields = [
        field for field in df.schema[struct_name].dataType.names if field not in skip
    ]
    return df.withColumns({field: F.col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
