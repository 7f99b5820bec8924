"""Reports answering the four core business questions about failures.

All four start from failure counts per asset and sensor, so the large table is scanned once and aggregated before
any join. ``counts`` below is that aggregate, from :func:`count_failures_in_fact` or :func:`count_failures_in_silver`.

Results match an inner join of the fact and dimension tables: failures of unregistered assets are excluded,
and an asset with two dimension rows counts twice.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure
from faultline.operators.ordering import compute_rank_offsets
from faultline.plans.gold import count_sensor_assignments

TOP_RANKS = 10

_ANSWER_COLUMNS = "question asset_id name group_name sensor_id rnk failures avg_failures_per_asset".split()


def count_failures_in_fact(fact: DataFrame) -> DataFrame:
    """Count ``failures`` per ``asset_id`` and ``sensor_id`` in the gold fact table."""
    failures = fact.filter(is_failure() & F.isnotnull("asset_id"))
    return failures.groupBy("asset_id", "sensor_id").agg(F.count("*").alias("failures"))


def count_failures_in_silver(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`count_failures_in_fact` from silver, without building the fact table."""
    per_sensor = (
        logs.filter(is_failure())
        .groupBy(F.col("sensor_code").alias("sensor_id"))
        .count()
    )
    return per_sensor.join(count_sensor_assignments(relation), "sensor_id").select(
        "asset_id", "sensor_id", (F.col("count") * F.col("listings")).alias("failures")
    )


def count_asset_failures(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute ``qt_failures`` for each distinct dimension row with at least one failure."""
    per_asset = counts.groupBy("asset_id").agg(F.sum("failures").alias("failures"))
    dim_row_counts = assets.groupBy("asset_id", "name", "group_name").agg(
        F.count("*").alias("entries")
    )
    return dim_row_counts.join(per_asset, "asset_id").select(
        (F.col("failures") * F.col("entries")).alias("qt_failures"),
        "asset_id",
        "name",
        "group_name",
    )


def total_failures(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the total failure count ``qt``, always as a single row (question 1)."""
    return count_asset_failures(counts, assets).agg(
        F.coalesce(F.sum("qt_failures"), F.lit(0)).alias("qt")
    )


def find_asset_with_most_failures(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the asset with the most failures, breaking ties by ascending ID, name and group (question 2)."""
    return (
        count_asset_failures(counts, assets)
        .orderBy(F.desc("qt_failures"), "asset_id", "name", "group_name")
        .limit(1)
    )


def compute_group_average_failures(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute average failures per failing asset in each group, sorted by ascending group total (question 3)."""
    groups = _aggregate_group_failures(counts, assets).withColumn(
        "shortfall", -F.col("failures")
    )
    return (
        groups.join(compute_rank_offsets(groups, [], "shortfall"), "shortfall")
        .select(
            "avg_failures_per_asset",
            "group_name",
            (F.col("ahead") + 1).alias("sort_position"),
        )
        .orderBy("sort_position", "group_name")
    )


def rank_sensors(
    counts: DataFrame, assets: DataFrame, max_rank: int | None = None
) -> DataFrame:
    """Rank each asset's sensors by failure count (question 4). Ties share a rank and leave a gap; output is unsorted.

    Ranks are computed over an asset's distinct failure counts rather than its sensors, so a skewed asset is never
    sorted in a single task. A sensor appears once per dimension row of its asset, and all those rows are ranked.
    """
    dim_row_counts = assets.groupBy("asset_id").agg(F.count("*").alias("entries"))
    ranks = (
        compute_rank_offsets(counts, ["asset_id"], "failures")
        .join(dim_row_counts, "asset_id")
        .select(
            "asset_id", "failures", (F.col("ahead") * F.col("entries") + 1).alias("rnk")
        )
    )
    if max_rank is not None:
        ranks = ranks.filter(F.col("rnk") <= max_rank)
    return (
        counts.join(ranks, ["asset_id", "failures"])
        .join(assets, "asset_id")
        .select("rnk", "failures", "asset_id", "name", "group_name", "sensor_id")
    )


def build_top_sensors_sheet(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Format question 4 for the published sheet: sorted, without sensor IDs, limited to rank 10 including ties."""
    return (
        rank_sensors(counts, assets, TOP_RANKS)
        .drop("sensor_id")
        .orderBy("asset_id", "rnk")
    )


def build_all_answers(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Union the four answers into one table, labeled by ``question``. Missing columns are filled with null."""
    answers = [
        total_failures(counts, assets).withColumnRenamed("qt", "failures"),
        find_asset_with_most_failures(counts, assets).withColumnRenamed(
            "qt_failures", "failures"
        ),
        _aggregate_group_failures(counts, assets),
        rank_sensors(counts, assets),
    ]
    numbered_answers = [
        answer.withColumn("question", F.lit(number))
        for number, answer in enumerate(answers, start=1)
    ]
    all_answers = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_answers
    )
    return all_answers.select(*_ANSWER_COLUMNS)


def _aggregate_group_failures(counts: DataFrame, assets: DataFrame) -> DataFrame:
    total = F.sum("qt_failures")
    return (
        count_asset_failures(counts, assets)
        .groupBy("group_name")
        .agg(
            total.alias("failures"),
            (total / F.count_distinct("asset_id")).alias("avg_failures_per_asset"),
        )
    )
