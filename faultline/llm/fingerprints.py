"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz, Chowdhury and Alspector, 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF): common terms carry little information, and
rare ones are mostly noise. A signature is the hash of a text's sorted distinct lexicon terms. Changing a single term
changes the signature, so additional signatures are computed over random lexicon subsets of decreasing size.
Large subsets tolerate a few edits, and small ones tolerate substantial rewrites.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import (
    chunked_udf,
    from_lists,
    filter_ragged,
    cache_per_worker,
    sort_and_deduplicate_rows,
    to_binary,
    to_lists,
)
from faultline.llm.documents import (
    MAX_BROADCAST_IDS,
    bind,
    unused_column_name,
    variant,
    text_or_empty,
    with_struct_fields,
)
from faultline.llm.words import count_terms, mix64, hash_terms
from faultline.llm.workspace import store
from faultline.operators.joins import look_up

# Natural-log IDF bounds: keep terms that occur in between 1 in 5 and 1 in 10,000 texts.
MIN_IDF = 1.6
MAX_IDF = 9.2
NUM_SIGNATURES = 64
MIN_SAMPLING_RATE = 1 / 4096
MAX_BROADCAST_TERMS = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """A materialised table of ``term`` hashes and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame,
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
    max_broadcast_hashes: int = MAX_BROADCAST_IDS,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ``ln(texts / texts with the term)``, is within the inclusive bounds.

    Texts are deduplicated first so that duplicates do not inflate document frequencies. Null text is treated as empty.
    """
    texts = _deduplicate_texts(docs, max_broadcast_hashes)
    # Materialise the count so that its shuffle files are released before the terms are counted.
    idf = F.log(F.lit(store(texts.groupBy().count()).first()[0]) / F.col("count"))
    terms = store(
        count_terms(texts, once_per_text=True)
        .where(idf.between(min_idf, max_idf))
        .select("term")
    )
    return Lexicon(terms, terms.count())


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    columns: dict[str, str] | None = None,
    n_signatures: int = NUM_SIGNATURES,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per entry of ``columns`` (output name to source column).

    A fingerprint is a hyphen-separated list of hexadecimal signatures. The first covers the whole lexicon, and a
    signature is empty if the text has no term in its subset. A text with no lexicon terms uses the hash of all its
    terms as its first signature, so that such texts do not all collide. Null, empty and blank texts share one
    fingerprint, and long texts are not truncated. Only a row's text is used, so duplicate rows get the same result,
    other columns may be null, and empty input produces an empty result. Existing columns with the same names are
    replaced.
    """
    columns = columns or {"fingerprint": "text"}
    texts = {
        name: F.coalesce(F.col(source).cast("string"), F.lit(""))
        for name, source in columns.items()
    }
    if lexicon.size > max_broadcast_terms:
        return _fingerprint_by_join(docs, lexicon, texts, n_signatures)

    get_index = cache_per_worker(
        docs.sparkSession, pd.Index, lexicon.terms.toArrow()["term"].to_numpy()
    )

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        terms, offsets = sort_and_deduplicate_rows(*hash_terms(batch))
        lexicon_terms = filter_ragged(
            terms, offsets, get_index().get_indexer(terms) >= 0
        )
        return _compute_fingerprints(
            *lexicon_terms, _hash_rows(terms, offsets), n_signatures
        )

    def fingerprint_columns(*batches: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(fingerprint_batch, batches)), list(columns)
        )

    schema = f"struct<{', '.join(f'`{name}`: string' for name in columns)}>"
    return with_struct_fields(
        docs, chunked_udf(fingerprint_columns, schema)(*texts.values())
    )


def estimate_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms. Only identical fingerprints score 1.

    A signature matches if its subset is small enough to exclude all differing terms, yet large enough to contain a
    shared one. Subsets shrink by a constant factor, so each match lowers the estimated distance by that factor.
    """

    def estimate(matches: Column) -> Column:
        exponent = F.size(F.array_remove(matches, False)) / F.greatest(
            F.size(matches) - 1, F.lit(1)
        )
        return 1 - F.pow(MIN_SAMPLING_RATE, exponent)

    match_flags = F.zip_with(
        F.split(fingerprint, "-"),
        F.split(other, "-"),
        lambda a, b: (a != "") & (a == b),
    )
    return F.when(fingerprint == other, 1.0).otherwise(bind(match_flags, estimate))


def _deduplicate_texts(docs: DataFrame, max_broadcast_hashes: int) -> DataFrame:
    """Return distinct ``text`` values. If few hashes are duplicated, only their texts are shuffled and compared."""
    texts = docs.select(text_or_empty().alias("text"))
    dup_hashes = store(
        texts.groupBy(variant().alias("hash"))
        .count()
        .where(F.col("count") > 1)
        .select("hash")
    )
    if dup_hashes.count() > max_broadcast_hashes:
        return texts.distinct()
    unique, duplicates = (
        texts.join(F.broadcast(dup_hashes), variant() == F.col("hash"), how)
        for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct())


def _fingerprint_by_join(
    docs: DataFrame, lexicon: Lexicon, texts: dict[str, Column], n_signatures: int
) -> DataFrame:
    """Add fingerprints by joining the terms of each distinct text to a lexicon that is too large to broadcast."""

    def extract_terms(batch: pa.Array) -> pa.Array:
        terms, offsets = sort_and_deduplicate_rows(*hash_terms(batch))
        fields = [to_lists(terms, offsets), _hash_rows(terms, offsets)]
        return pa.StructArray.from_arrays(fields, ["terms", "overall"])

    def fingerprint_batch(
        lexicon_terms: pa.Array, fallback_hashes: pa.Array
    ) -> pa.Array:
        return _compute_fingerprints(
            *from_lists(lexicon_terms), fallback_hashes.to_numpy(), n_signatures
        )

    distinct_texts = docs.select(
        F.explode(F.array(*texts.values())).alias("text")
    ).distinct()
    text_terms = chunked_udf(extract_terms, "terms array<bigint>, overall bigint")(
        F.col("text")
    )
    text_terms = store(
        distinct_texts.select(
            F.sha2("text", 256).alias("digest"), text_terms.alias("all")
        ).select("digest", "all.*")
    )
    matched_terms = look_up(
        text_terms.select("digest", F.explode("terms").alias("term")),
        lexicon.terms,
        ["term"],
    )
    matched_terms = matched_terms.groupBy("digest").agg(
        F.sort_array(F.collect_list("term")).alias("known")
    )
    fingerprint = F.arrow_udf(fingerprint_batch, "string")("known", "overall")
    lookup_df = store(
        text_terms.join(matched_terms, "digest", "left").select(
            "digest", fingerprint.alias("fingerprint")
        )
    )

    digest_cols = {
        name: unused_column_name(docs, f"{name.lower()}_digest") for name in texts
    }
    df = docs.withColumns(
        {digest_cols[name]: F.sha2(text, 256) for name, text in texts.items()}
    )
    for name, digest_col in digest_cols.items():
        df = (
            df.drop(name)
            .join(lookup_df.toDF(digest_col, name), digest_col)
            .drop(digest_col)
        )
    return df


def _compute_fingerprints(
    terms: np.ndarray,
    offsets: np.ndarray,
    fallback_hashes: np.ndarray,
    n_signatures: int,
) -> pa.Array:
    """Fingerprint a ragged array of sorted lexicon terms, falling back to the hash of all of a text's terms."""
    signatures = []
    multipliers = mix64(np.arange(1, n_signatures + 1)) | 1
    for sampling_rate, multiplier in zip(
        np.geomspace(1, MIN_SAMPLING_RATE, n_signatures), multipliers, strict=True
    ):
        in_subset = (terms * multiplier).view(np.uint64) <= int(
            sampling_rate * 2**64
        ) - 1
        subset, subset_offsets = filter_ragged(terms, offsets, in_subset)
        hashes = _hash_rows(subset, subset_offsets)
        has_terms = np.diff(subset_offsets) > 0
        signatures.append(
            pc.if_else(
                has_terms,
                _as_hex(hashes),
                "" if signatures else _as_hex(fallback_hashes),
            )
        )
    return pc.binary_join_element_wise(*signatures, "-")


def _hash_rows(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each row's term sequence by mixing every term with its position and summing the results."""
    positions = np.arange(len(terms)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.diff(np.append(0, np.cumsum(mix64(terms + positions)))[offsets])


def _as_hex(hashes: np.ndarray) -> pa.Array:
    digits = np.frombuffer(hashes.astype(">i8").tobytes().hex().encode(), np.uint8)
    return to_binary(digits, np.arange(len(hashes) + 1) * 16).view(pa.string())
