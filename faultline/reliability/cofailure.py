"""Find co-failing sensors: those that fail on the same asset in the same 10-minute slot at least twice.

Pairwise comparison within a slot is quadratic when many sensors of a large asset fail at once. Three optimisations
reduce the cost, and none ever makes more comparisons than a plain self-join on the slot:

* Sensors with identical shared slots form an equivalence group, and only its representative is compared.
* Each sensor's largest slot is skipped, since a pair with two shared slots is still found in the other one.
  A single asset-wide outage therefore adds no comparisons.
* The remaining large slots are split into tiles (hash buckets), which are compared in separate tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE, log_micros, period_index
from faultline.functions.readings import is_failure, has_sensor_and_time
from faultline.operators.components import connected_components
from faultline.operators.joins import look_up
from faultline.plans.gold import attach_assets
from faultline.sources.scratch import materialize

SLOT = 10 * MINUTE
SENSORS_PER_TILE = 128

_SLOT = ["asset_id", "slot"]
_TWINS = ["asset_id", "first"]


def get_failure_slots(
    logs: DataFrame, relation: DataFrame, slot_length: int = SLOT
) -> DataFrame:
    """Return each distinct (asset_id, sensor_id, slot) with a failure. Slots are clock-aligned tumbling windows."""
    slots = logs.filter(is_failure() & has_sensor_and_time()).select(
        "sensor_code", period_index(log_micros(), slot_length).alias("slot")
    )
    return attach_assets(slots.distinct(), relation).select(
        "asset_id", "sensor_id", "slot"
    )


def find_cofailure_pairs(
    slots: DataFrame, tile_size: int = SENSORS_PER_TILE
) -> DataFrame:
    """Return sensor pairs that share at least two slots, with their ``shared_slots`` count and Jaccard similarity."""
    sensors = _group_equivalent_sensors(slots)
    memberships = _build_slot_memberships(sensors)
    candidate_pairs = _meet(memberships, memberships, tile_size).filter("a < b")
    self_pairs = sensors.filter("sensor_id = first and twins > 1").select(
        "asset_id", "first", "first", F.size("shared")
    )
    pairs = (
        _with_shared_slots(candidate_pairs, sensors)
        .filter("shared_slots >= 2")
        .union(self_pairs)
    )

    # Split each pair of groups into tiles on both sides before expanding it to the member sensors.
    group_tiles = sensors.filter("sensor_id = first").select(
        *_TWINS, _explode_tiles("twins", tile_size)
    )
    members = sensors.select(
        *_TWINS, _assign_tile("sensor_id", "twins", tile_size), "sensor_id", "slots"
    )
    for side in "ab":
        pairs = pairs.join(
            group_tiles.toDF("asset_id", side, f"tile_{side}"), ["asset_id", side]
        )
    pairs = _spread(pairs, pairs.columns)
    for side in "ab":
        join_keys = ["asset_id", side, f"tile_{side}"]
        pairs = pairs.join(
            members.toDF(*join_keys, f"sensor_{side}", f"slots_{side}"), join_keys
        )
    return pairs.filter("a < b or sensor_a < sensor_b").select(
        "asset_id",
        F.least("sensor_a", "sensor_b").alias("sensor_a"),
        F.greatest("sensor_a", "sensor_b").alias("sensor_b"),
        "shared_slots",
        F.expr("shared_slots / (slots_a + slots_b - shared_slots)").alias("jaccard"),
    )


def find_cofailure_clusters(
    slots: DataFrame, tile_size: int = SENSORS_PER_TILE
) -> DataFrame:
    """Return each co-failing sensor with the ID and size of its connected component, which may span assets.

    In each slot, every sensor is first compared with the anchor, the sensor with the most shared slots. Sensors that
    pair with the anchor are connected through it and need no pairwise comparison, so a group that fails together
    costs one edge per sensor.
    """
    sensors = _group_equivalent_sensors(slots)
    memberships = _build_slot_memberships(sensors)
    anchor_pairs = memberships.select("asset_id", "first", "anchor").toDF(
        "asset_id", "a", "b"
    )
    anchor_edges = materialize(
        _with_shared_slots(anchor_pairs, sensors).filter("shared_slots >= 2")
    )
    memberships = memberships.join(
        anchor_edges.toDF(*_TWINS, "anchor", "tie"), [*_TWINS, "anchor"], "left"
    )
    unmatched = memberships.filter("tie is null").drop("tie")
    candidate_pairs = _meet(unmatched, memberships, tile_size).filter(
        "a < b or tie is not null"
    )
    edges = anchor_edges.union(
        _with_shared_slots(candidate_pairs, sensors).filter("shared_slots >= 2")
    ).select("a", "b")
    clusters = connected_components(edges.union(sensors.select("first", "sensor_id")))
    return clusters.toDF("sensor_id", "cluster_id", "cluster_size")


def _group_equivalent_sensors(slots: DataFrame) -> DataFrame:
    """Assign sensors with identical shared slots to equivalence groups, dropping those with fewer than two.

    Each sensor gets its total slot count (``slots``), its group's representative (``first``) and the group size
    (``twins``). ``shared`` lists the slots in which another sensor also failed, in ascending order of sensor count.
    The array is bounded by 144 slots per day.
    """
    slot_sizes = slots.groupBy(_SLOT).agg(F.count("*").alias("crowd"))
    shared_slot = F.when(F.col("crowd") > 1, F.struct("crowd", "slot"))
    sensors = (
        look_up(slots, slot_sizes, _SLOT)
        .groupBy("asset_id", "sensor_id")
        .agg(
            F.count("*").alias("slots"),
            F.sort_array(F.collect_list(shared_slot))["slot"].alias("shared"),
        )
        .filter(F.size("shared") >= 2)
        .withColumn("digest", F.sha2(F.col("shared").cast("string"), 256))
    )
    groups = sensors.groupBy("asset_id", "digest").agg(
        F.min("sensor_id").alias("first"), F.count("*").alias("twins")
    )
    return materialize(look_up(sensors, groups, ["asset_id", "digest"]).drop("digest"))


def _build_slot_memberships(sensors: DataFrame) -> DataFrame:
    """Return one row per representative and slot to compare, with the slot's size (``crowd``) and ``anchor``."""
    candidate_slot = F.explode(F.slice("shared", 1, F.size("shared") - 1)).alias("slot")
    memberships = sensors.filter("sensor_id = first").select(
        *_TWINS, F.size("shared").alias("reach"), candidate_slot
    )
    slot_stats = memberships.groupBy(_SLOT).agg(
        F.count("*"), F.max(F.struct("reach", "first"))["first"]
    )
    return look_up(
        memberships,
        slot_stats.toDF(*_SLOT, "crowd", "anchor").filter("crowd > 1"),
        _SLOT,
    )


def _meet(seekers: DataFrame, partners: DataFrame, tile_size: int) -> DataFrame:
    """Pair ``seekers`` (as ``a``) with ``partners`` (as ``b``) within each slot, using a join salted by tile."""
    seekers = seekers.select(
        *_SLOT, F.col("first").alias("a"), _explode_tiles("crowd", tile_size)
    )
    partners = partners.withColumns(
        {"b": F.col("first"), "tile": _assign_tile("first", "crowd", tile_size)}
    )
    join_keys = [*_SLOT, "tile"]
    return _spread(seekers, join_keys).join(_spread(partners, join_keys), join_keys)


def _with_shared_slots(pairs: DataFrame, sensors: DataFrame) -> DataFrame:
    pairs = pairs.select("asset_id", "a", "b").distinct()
    representatives = sensors.filter("sensor_id = first").select(*_TWINS, "shared")
    for side in "ab":
        pairs = pairs.join(
            representatives.toDF("asset_id", side, f"shared_{side}"), ["asset_id", side]
        )
    shared_slots = F.size(F.array_intersect("shared_a", "shared_b")).cast("bigint")
    return pairs.select("asset_id", "a", "b", shared_slots.alias("shared_slots"))


def _assign_tile(id_col: str, count_col: str, tile_size: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.ceil(F.col(count_col) / tile_size))


def _explode_tiles(count_col: str, tile_size: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_size) - 1)
    ).alias("tile")


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small partitions that fan out to many rows."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
