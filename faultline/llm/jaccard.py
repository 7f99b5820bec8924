"""An exact Jaccard similarity join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Shingles are sorted by ascending frequency. Two sets with a required overlap of ``o`` share at least ``m`` of their
first ``size - o + m`` shingles. A longer prefix produces more join rows but fewer candidates to verify, so each set
chooses its own ``m`` by estimated cost, and a pair must reach the smaller of its two match counts.

Identical sets are deduplicated before the join. Grouping also avoids comparing all pairs of near-duplicates: sets
are first compared with a few pivots, and after that only sets from different groups are paired.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import label_components
from faultline.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    unused_column_name,
)
from faultline.llm.shingles import summarise_shingle_sets, find_shared_shingles
from faultline.llm.skew import salted_join
from faultline.llm.workspace import store, stored_result

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MAX_MATCHES = 8
# Cost model: verifying this many shingles of a pair costs about as much as one joined row.
SHINGLES_PER_ROW = 16
POSTINGS_PER_TILE = 64
PIVOT_GROWTH = 8

_POSTING = ["node", "label", "size", "shared", "position", "matches"]


@stored_result
def similarity_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return one row per document, with ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    Each connected component is identified by its smallest id, and ``is_first`` marks its first document. Null, empty
    and blank texts match nothing; long texts are not truncated. Rows with the same id and text are one document.
    Rows with a null id are excluded, other columns are ignored, and empty input produces an empty result.
    """
    min_jaccard = _to_fraction(threshold)
    members, classes, sets = _deduplicate_shingle_sets(docs, min_jaccard, shingle_words)
    labels = _label_linked_sets(
        sets, _build_prefix_postings(sets, min_jaccard), min_jaccard
    )

    labelled = sets.select("node", "digest", "first", "copies").join(labels, "node")
    agg_exprs = [F.min("first").alias("first"), F.sum("copies").alias("copies")]
    merged = store(
        labelled.groupBy("label").agg(
            F.struct(*agg_exprs).alias("merged"), F.count("*").alias("sets")
        )
    )
    merged = salted_join(
        labelled.select("digest", "label"),
        merged,
        "label",
        ["digest"],
        merged.drop("merged"),
    )
    groups = classes.join(merged, "digest", "left")
    groups = groups.select(
        "digest", F.coalesce("merged", F.struct("first", "copies")).alias("group")
    )
    first_key = F.coalesce("group.first", F.struct(*DOCUMENT_KEY))
    return salted_join(
        members,
        groups,
        "digest",
        DOCUMENT_KEY,
        classes.select("digest", "copies"),
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("group.copies", F.lit(1)).alias("component_size"),
        (first_key == F.struct(*DOCUMENT_KEY)).alias("is_first"),
    )


@stored_result
def similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the edges of :func:`similarity_groups` as ``doc_id``, a smaller ``other_id``, and their ``similarity``.

    Documents with identical sets are represented by the first; each of the others is paired only with it, at
    similarity 1. Every edge between distinct sets is returned, so the result can be far larger than the groups.
    """
    min_jaccard = _to_fraction(threshold)
    members, classes, sets = _deduplicate_shingle_sets(docs, min_jaccard, shingle_words)
    postings = _filter_multi_label_postings(
        _build_prefix_postings(sets, min_jaccard).withColumn("label", F.col("node"))
    )
    edges = _verified(_pair_across_labels(postings), sets, min_jaccard)
    duplicates = salted_join(members, classes, "digest", DOCUMENT_KEY).filter(
        F.struct(*DOCUMENT_KEY) != F.col("first")
    )
    pairs = edges.select(
        F.greatest("a_id", "b_id"), F.least("a_id", "b_id"), "similarity"
    )
    return pairs.union(duplicates.select("doc_id", "first.doc_id", F.lit(1.0))).toDF(
        "doc_id", "other_id", "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each component of :func:`similarity_groups`.

    Rows with a null id are kept, deduplicated by text.
    """
    flag_col = unused_column_name(docs, "is_copy")
    duplicates = similarity_groups(docs, threshold, shingle_words).filter(
        "not is_first"
    )
    flagged = join_on_document_key(
        docs, duplicates.select(*DOCUMENT_KEY, F.lit(True).alias(flag_col)), once=True
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator()


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic."""
    return F.call_function(
        "div",
        count * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


def _required_overlap(size: Column, other_size: Column, limit: Fraction) -> Column:
    return _ceil_fraction(size + other_size, limit / (1 + limit))


def _min_required_overlap(
    size: Column, min_other_size: Column, limit: Fraction
) -> Column:
    """Return the minimum overlap required to match any set of at least ``min_other_size`` shingles."""
    return F.greatest(
        _required_overlap(size, min_other_size, limit), _ceil_fraction(size, limit)
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, limit: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents, their equivalence classes by shingle set, and the candidate sets with node ids.

    Candidate sets have enough shared shingles to reach the threshold. Each keeps its full ``size`` but only its
    shared ``shingles``, since no others can appear in an intersection.
    """
    texts = select_keyed_texts(docs)
    members = store(summarise_shingle_sets(texts, shingle_words))
    classes = members.filter("n_shingles > 0").groupBy(
        "digest", F.col("n_shingles").alias("size")
    )
    classes = store(
        classes.agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("copies")
        )
    )
    n_documents, n_ids, n_shingles = members.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum("n_shingles")
    ).first()
    # The key is shuffled with every shingle, so omit the variant when the ids alone are unique.
    key = ["doc_id"] if n_ids == n_documents else DOCUMENT_KEY
    sets = find_shared_shingles(texts, key, shingle_words, n_shingles or 0).join(
        classes.select("*", "first.*"), key
    )
    sets = sets.filter(F.size("shingles") >= _ceil_fraction(F.col("size"), limit))
    return (
        members,
        classes,
        store(
            sets.drop(*DOCUMENT_KEY).withColumn("node", F.monotonically_increasing_id())
        ),
    )


def _build_prefix_postings(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Return one row per set and prefix ``shingle``, with its ``position`` and the set's required ``matches``.

    Shingles unique to one set sort first. They count towards the prefix length but need no postings. A shingle is
    also skipped if its position is too late to count even against the smallest set that contains it.
    """
    exploded = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(
        (F.count("*") - 1).alias("others"), F.min("size").alias("smallest")
    )
    frequencies = store(frequencies.filter("others > 0"))
    slack = F.col("size") - _min_required_overlap(
        F.col("size"), F.col("smallest"), limit
    )
    ordered = salted_join(
        exploded, frequencies, "shingle", ["node"], frequencies.drop("smallest")
    )
    ordered = ordered.groupBy("node", "size").agg(
        F.sort_array(
            F.collect_list(F.struct("others", "shingle", slack.alias("slack")))
        ).alias("order"),
        F.count("*").alias("shared"),
        (F.sum("others") / F.col("size")).alias("centrality"),
    )

    def with_position(entry: Column, index: Column) -> Column:
        """Add a shingle's position and the smallest match count whose prefix includes it."""
        position = F.col("size") - F.col("shared") + index
        return entry.withField("position", position).withField(
            "from_matches", position - entry["slack"] + 1
        )

    min_overlap = _ceil_fraction(F.col("size"), limit)
    longest_prefix = F.slice(
        "order", 1, (F.col("shared") - min_overlap + MAX_MATCHES).cast("int")
    )
    eligible_sets = (
        ordered.filter(F.col("shared") >= min_overlap)
        .withColumn("entries", F.transform(longest_prefix, with_position))
        .withColumn(
            "matches",
            _choose_match_count(
                F.col("entries"), F.least(min_overlap, F.lit(MAX_MATCHES))
            ),
        )
    )
    prefix = F.filter(
        "entries", lambda entry: entry["from_matches"] <= F.col("matches")
    )
    postings = eligible_sets.select(
        "node", "size", "shared", "matches", "centrality", F.inline(prefix)
    )
    return store(postings.drop("others", "slack", "from_matches"))


def _choose_match_count(entries: Column, max_matches: Column) -> Column:
    """Return the match count that minimises the estimated join and verification cost.

    Each prefix shingle joins to one row per other set containing it, and each candidate takes ``matches`` such rows.
    """

    def estimate_cost(matches: Column) -> Column:
        prefix = F.filter(entries, lambda entry: entry["from_matches"] <= matches)
        join_rows = F.aggregate(
            prefix["others"], F.lit(0.0), lambda acc, count: acc + count
        )
        verification_cost = (
            F.floor(join_rows / matches) * F.col("shared") / SHINGLES_PER_ROW
        )
        return F.struct(
            (join_rows + verification_cost).alias("cost"), matches.alias("matches")
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), max_matches), estimate_cost))[
        "matches"
    ]


def _label_linked_sets(
    sets: DataFrame, postings: DataFrame, limit: Fraction
) -> DataFrame:
    """Return the component label of each set that has at least one edge.

    Each pass uses more pivots, as long as that is much cheaper than comparing all remaining cross-component pairs.
    The last pass compares all remaining pairs, so pivots reduce work without affecting connectivity.
    """
    edge_dfs, n_buckets = [], 1
    postings = postings.withColumn("label", F.col("node"))
    while True:
        postings = _filter_multi_label_postings(postings)
        n_postings = F.col("holders").cast("double")
        all_pairs, pivot_pairs = postings.agg(
            F.sum(F.when(F.col("label") != F.col("main_label"), n_postings)),
            F.sum(F.least(n_postings, F.lit(n_buckets))),
        ).first()
        is_last_pass = not all_pairs or all_pairs <= 2 * pivot_pairs
        posting_pairs = (
            _pair_across_labels(postings)
            if is_last_pass
            else _pair_with_pivots(postings, n_buckets)
        )
        edge_dfs.append(store(_verified(posting_pairs, sets, limit).select("a", "b")))
        labels = label_components(reduce(DataFrame.union, edge_dfs))
        if is_last_pass:
            return labels
        postings = postings.drop("label", "holders", "main_label").join(
            labels, "node", "left"
        )
        postings = postings.withColumn("label", F.coalesce("label", "node"))
        n_buckets *= PIVOT_GROWTH


def _filter_multi_label_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of shingles with multiple labels, adding the posting count (``holders``) and ``main_label``."""
    shingle_stats = postings.groupBy("shingle", "label").count().groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("labels"),
        F.sum("count").alias("holders"),
        F.max(F.struct("count", "label"))["label"].alias("main_label"),
    )
    multi_label = store(shingle_stats.filter("labels > 1").drop("labels"))
    return store(
        salted_join(
            postings, multi_label, "shingle", ["node"], multi_label.drop("main_label")
        )
    )


def _pair_with_pivots(postings: DataFrame, n_buckets: int) -> DataFrame:
    """Hash each shingle's postings into buckets, and pair all of them with the most central set of each bucket."""
    bucket = F.pmod(F.xxhash64("node", F.lit(n_buckets)), F.lit(n_buckets))
    pivots = postings.groupBy("shingle", bucket).agg(
        F.max(F.struct("centrality", *_POSTING)).alias("b")
    )
    probes = postings.select("shingle", F.struct(*_POSTING).alias("a"))
    return salted_join(
        probes, pivots.select("shingle", "b"), "shingle", ["a.node"]
    ).filter("a.label != b.label")


def _pair_across_labels(postings: DataFrame) -> DataFrame:
    """Pair each shingle's postings whose labels differ, once per shingle and with the smaller node as ``a``.

    Only postings outside the shingle's most frequent label probe for matches; long posting lists are split into tiles.
    """
    n_tiles = F.ceil(F.col("holders") / POSTINGS_PER_TILE)
    in_main = F.col("label") == F.col("main_label")
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
    assigned_tile = F.pmod(F.xxhash64("node"), n_tiles).alias("tile")
    probes = postings.filter(~in_main).select(
        "shingle", all_tiles, F.struct(*_POSTING).alias("seeker")
    )
    targets = postings.select(
        "shingle",
        assigned_tile,
        in_main.alias("in_main"),
        F.struct(*_POSTING).alias("partner"),
    )
    pairs = probes.join(targets, ["shingle", "tile"]).filter(
        "in_main or seeker.label < partner.label"
    )
    return pairs.select(
        F.least("seeker", "partner").alias("a"),
        F.greatest("seeker", "partner").alias("b"),
    )


def _verified(meetings: DataFrame, sets: DataFrame, limit: Fraction) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that pass the size, position and count filters and exact verification."""
    a, b = F.col("a"), F.col("b")
    min_overlap = _required_overlap(a["size"], b["size"], limit)
    matches = F.least(a["matches"], b["matches"])
    remaining = F.least(a["size"] - a["position"], b["size"] - b["position"])
    hits = meetings.filter(
        (F.least(a["shared"], b["shared"]) >= min_overlap)
        & (remaining > min_overlap - matches)
    )
    hit_counts = hits.groupBy(
        a["node"].alias("a"), b["node"].alias("b"), matches.alias("matches")
    ).count()
    pairs = candidates = store(hit_counts.filter("count >= matches").select("a", "b"))
    # A pivot is always ``b`` and is joined last, so that its shingles are not shuffled once per candidate pair.
    for end in ("a", "b"):
        side = sets.select("node", "first.doc_id", "size", "shingles")
        side = side.toDF(end, f"{end}_id", f"{end}_size", f"{end}_shingles")
        pairs = salted_join(
            pairs, side, end, ["a", "b"], candidates.groupBy(end).count()
        )
    overlap = F.col("overlap")
    a_size = F.col("a_size")
    b_size = F.col("b_size")
    pairs = pairs.withColumn(
        "overlap",
        F.explode(F.array(F.size(F.array_intersect("a_shingles", "b_shingles")))),
    )
    edges = pairs.filter(overlap >= _required_overlap(a_size, b_size, limit))
    return edges.select(
        "a",
        "b",
        "a_id",
        "b_id",
        (overlap / (a_size + b_size - overlap)).alias("similarity"),
    )
