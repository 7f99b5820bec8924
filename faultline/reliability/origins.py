"""Rank sensors as likely failure origins by running PageRank over failures in consecutive minutes.

Each sensor (a follower) distributes its score to the sensors that failed on the same asset in the previous minute
(its leaders), weighted by frequency. When many sensors fail in both minutes, contributions are pooled per minute
instead of linked pairwise, which keeps the link count within a small multiple of the failure count.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE
from faultline.operators.joins import look_up
from faultline.reliability.cofailure import get_failure_slots
from faultline.sources.scratch import materialize

ITERATIONS = 20
DAMPING = 0.85
POOLING_THRESHOLD = 16

_TRANSITION_KEYS = ["asset_id", "minute"]


def compute_origin_scores(
    logs: DataFrame, relation: DataFrame, pooling_threshold: int = POOLING_THRESHOLD
) -> DataFrame:
    """Compute a PageRank ``score`` for each ``sensor_id`` with a timestamped failure on an asset. Scores sum to 1."""
    failure_minutes = materialize(get_failure_slots(logs, relation, MINUTE))
    sensors = failure_minutes.select("sensor_id").distinct()
    sensor_count = sensors.count()
    if sensor_count == 0:
        return sensors.withColumn("score", F.lit(0.0))

    roles = materialize(_assign_transition_roles(failure_minutes, pooling_threshold))
    out_degrees = (
        roles.filter("follows")
        .groupBy("sensor_id")
        .agg(F.sum("other_leaders").alias("choices"))
    )
    weighted_links = look_up(
        _build_links(roles), out_degrees, ["sensor_id"]
    ).withColumn("share", F.col("times") / F.col("choices"))
    links = materialize(weighted_links.select("sensor_id", "leader", "share"))
    pool_leaders = roles.filter(F.col("pooled") & F.col("leads")).select(
        *_TRANSITION_KEYS, F.col("sensor_id").alias("leader")
    )
    pool_followers = None
    if not pool_leaders.isEmpty():
        followers = roles.filter(F.col("pooled") & F.col("follows")).select(
            *_TRANSITION_KEYS, "sensor_id"
        )
        pool_followers = materialize(followers.join(out_degrees, "sensor_id"))

    # A sensor's score is its received contributions plus a uniform share of the undistributed rank mass.
    received = sensors.limit(0).withColumn("received", F.lit(0.0))
    base_score = 1 / sensor_count
    with _cache_links_by_sensor(links) as links:
        for _ in range(ITERATIONS):
            contributions = _with_score(links, received, base_score).select(
                "leader", F.expr("score * share AS gift")
            )
            if pool_followers is not None:
                scored_followers = _with_score(pool_followers, received, base_score)
                contributions = contributions.unionByName(
                    _compute_pooled_contributions(scored_followers, pool_leaders)
                )
            totals, observation = (
                contributions.groupBy("leader").agg(DAMPING * F.sum("gift")),
                Observation(),
            )
            totals = totals.toDF("sensor_id", "received").observe(
                observation, F.sum("received").alias("sum")
            )
            received = materialize(totals)
            base_score = (1 - (observation.get.get("sum") or 0.0)) / sensor_count
    return _with_score(sensors, received, base_score).select("sensor_id", "score")


@contextmanager
def _cache_links_by_sensor(links: DataFrame) -> Iterator[DataFrame]:
    """Cache the links, partitioned and sorted by sensor, so that iterations shuffle only the scores.

    Lost partitions are recomputed from the materialized table.
    """
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_links = (
        links.repartition(num_partitions, "sensor_id")
        .sortWithinPartitions("sensor_id")
        .persist()
    )
    try:
        cached_links.count()
        yield cached_links
    finally:
        cached_links.unpersist()


def _assign_transition_roles(
    failure_minutes: DataFrame, pooling_threshold: int
) -> DataFrame:
    """Flag whether each sensor ``leads`` or ``follows`` in each transition between consecutive failure minutes."""
    roles = (
        failure_minutes.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "asset_id", (F.col("slot") - F.col("lag")).alias("minute"), "sensor_id"
        )
        .agg((F.min("lag") == 0).alias("leads"), (F.max("lag") == 1).alias("follows"))
    )
    smaller_side = F.least(F.count_if("leads"), F.count_if("follows"))
    transitions = roles.groupBy(*_TRANSITION_KEYS).agg(
        F.count_if("leads").alias("leaders"), smaller_side.alias("smaller_side")
    )
    return look_up(
        roles, transitions.filter(F.col("smaller_side") > 0), _TRANSITION_KEYS
    ).select(
        *roles.columns,
        (F.col("leaders") - F.col("leads").cast("int")).alias("other_leaders"),
        (F.col("smaller_side") > max(pooling_threshold, 1)).alias("pooled"),
    )


def _build_links(roles: DataFrame) -> DataFrame:
    """Count the ``times`` each sensor followed each ``leader`` in unpooled transitions.

    A sensor that both leads and follows in a pooled transition would contribute to its own score. A self-loop with
    negative weight cancels that contribution.
    """
    unpooled = roles.filter(~F.col("pooled"))
    leaders = unpooled.filter("leads").select(
        *_TRANSITION_KEYS, F.col("sensor_id").alias("leader")
    )
    direct_links = (
        unpooled.filter("follows")
        .join(leaders, _TRANSITION_KEYS)
        .filter(F.col("sensor_id") != F.col("leader"))
    )
    self_loops = roles.filter(F.col("pooled") & F.col("leads") & F.col("follows"))
    return (
        direct_links.select("sensor_id", "leader", F.lit(1).alias("times"))
        .union(self_loops.select("sensor_id", "sensor_id", F.lit(-1)))
        .groupBy("sensor_id", "leader")
        .agg(F.sum("times").alias("times"))
    )


def _with_score(df: DataFrame, received: DataFrame, base_score: float) -> DataFrame:
    return df.join(received, "sensor_id", "left").withColumn(
        "score", F.zeroifnull("received") + base_score
    )


def _compute_pooled_contributions(
    followers: DataFrame, leaders: DataFrame
) -> DataFrame:
    pool_totals = followers.groupBy(*_TRANSITION_KEYS).agg(
        F.sum(F.col("score") / F.col("choices")).alias("gift")
    )
    return look_up(leaders, pool_totals, _TRANSITION_KEYS).select("leader", "gift")
