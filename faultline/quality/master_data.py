"""Find missing and duplicate keys in the equipment register and relation, and their effect on failure counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure, log_date
from faultline.operators.joins import look_up
from faultline.plans.gold import attach_assets
from faultline.quality.deliveries import distinct_logs


def find_key_violations(relation: DataFrame, equipments: DataFrame) -> DataFrame:
    """Return one row per violated key constraint and ``offending_id``, with that ID's ``row_count``."""
    has_id = F.isnotnull("offending_id")
    is_duplicate = F.col("row_count") > 1
    is_ambiguous = F.col("ambiguous")
    registered_ids = _count_rows_per_key(
        equipments, F.col("equipment_id"), F.struct("name", "group_name")
    )
    sensor_ids = _count_rows_per_key(
        relation, F.col("sensor_id"), F.col("equipment_id")
    ).filter(has_id)
    referenced_ids = _count_rows_per_key(
        relation, F.col("equipment_id"), F.col("sensor_id")
    ).filter(has_id)
    null_keys = relation.filter(F.isnull("sensor_id") | F.isnull("equipment_id")).agg(
        F.lit(None).cast("bigint").alias("offending_id"),
        F.count("*").alias("row_count"),
    )
    violations = [
        _report_violations(
            registered_ids,
            repeated_equipment=has_id & is_duplicate,
            conflicting_equipment=has_id & is_ambiguous,
            null_equipment_key=~has_id,
        ),
        _report_violations(
            sensor_ids, repeated_sensor=is_duplicate, shared_sensor=is_ambiguous
        ),
        _report_violations(
            referenced_ids.join(registered_ids, "offending_id", "left_anti"),
            unknown_equipment=has_id,
        ),
        _report_violations(null_keys, null_relation_key=F.col("row_count") > 0),
    ]
    return reduce(DataFrame.unionByName, violations)


def find_orphan_sensors(
    logs: DataFrame, relation: DataFrame, equipments: DataFrame
) -> DataFrame:
    """Find sensors whose logs join to no registered asset, with the reason and a summary of the dropped logs."""
    per_sensor = logs.groupBy("sensor_code").agg(
        F.count("*").alias("logs"),
        F.count_if(is_failure()).alias("failures"),
        F.min("log_datetime").alias("first_logged"),
        F.max("log_datetime").alias("last_logged"),
    )
    reason = (
        F.when(F.isnull("sensor_code"), "no_sensor_code")
        .when(F.col("facts") == 0, "unlisted_sensor")
        .otherwise("unknown_equipment")
    )
    return (
        _with_fan_out(per_sensor, relation, equipments)
        .filter(F.col("answers") == 0)
        .select(
            "sensor_code",
            reason.alias("reason"),
            "logs",
            "failures",
            "first_logged",
            "last_logged",
        )
    )


def reconcile_layers(
    logs: DataFrame, relation: DataFrame, equipments: DataFrame
) -> DataFrame:
    """Reconcile daily failure counts across silver, the fact table and reports, with rows each join drops or adds."""
    daily_sensor_failures = (
        logs.filter(is_failure())
        .groupBy("sensor_code", log_date().alias("log_date"))
        .count()
    )
    fact_count = F.col("facts")
    registered_count = F.col("registered_facts")
    reported_count = F.col("answers")
    multipliers = {
        "silver_failures": F.lit(1),
        "lost_at_relation": (fact_count == 0).cast("int"),
        "added_at_relation": F.greatest(fact_count - 1, F.lit(0)),
        "fact_failures": fact_count,
        "lost_at_dimension": fact_count - registered_count,
        "added_at_dimension": reported_count - registered_count,
        "answer_failures": reported_count,
    }
    return (
        _with_fan_out(daily_sensor_failures, relation, equipments)
        .groupBy("log_date")
        .agg(
            *(
                F.sum(F.col("count") * multiplier).alias(name)
                for name, multiplier in multipliers.items()
            )
        )
    )


def compute_count_inflation(
    logs: DataFrame, relation: DataFrame, equipments: DataFrame
) -> DataFrame:
    """Compare each registered asset's reported failure count with its deduplicated count.

    The difference is attributed, in this order, to duplicate logs, duplicate relation rows and duplicate register
    rows. These three components and ``distinct_failures`` sum to ``reported_failures``.
    """
    per_sensor = (
        distinct_logs(logs.filter(is_failure()))
        .groupBy("sensor_code")
        .agg(F.count("*").alias("different"), F.sum("copies").alias("delivered"))
    )
    entry_counts = equipments.groupBy(F.col("equipment_id").alias("asset_id")).agg(
        F.count("*").alias("entries")
    )
    distinct_count = F.col("different")
    delivered_count = F.col("delivered")
    fact_count = F.col("facts")
    return (
        attach_assets(per_sensor, relation)
        .withColumn("facts", delivered_count * F.col("listings"))
        .groupBy("asset_id")
        .agg(*(F.sum(name).alias(name) for name in ("different", "delivered", "facts")))
        .join(entry_counts, "asset_id")
        .select(
            "asset_id",
            (fact_count * F.col("entries")).alias("reported_failures"),
            distinct_count.alias("distinct_failures"),
            (delivered_count - distinct_count).alias("from_repeated_logs"),
            (fact_count - delivered_count).alias("from_repeated_relation"),
            (fact_count * (F.col("entries") - 1)).alias("from_repeated_register"),
        )
    )


def _with_fan_out(
    summaries: DataFrame, relation: DataFrame, equipments: DataFrame
) -> DataFrame:
    """Add each sensor's join fan-out per log: ``facts``, ``registered_facts`` and ``answers`` (reported rows)."""
    entry_counts = equipments.groupBy("equipment_id").agg(F.count("*").alias("entries"))
    fan_out = (
        look_up(relation, entry_counts, ["equipment_id"], "left")
        .groupBy(F.col("sensor_id").alias("sensor_code"))
        .agg(
            F.count("*").alias("facts"),
            F.count("entries").alias("registered_facts"),
            F.sum("entries").alias("answers"),
        )
    )
    return summaries.join(fan_out, "sensor_code", "left").fillna(
        0, ["facts", "registered_facts", "answers"]
    )


def _count_rows_per_key(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Return the ``row_count`` per key, flagging keys with multiple distinct non-null values as ``ambiguous``."""
    return df.groupBy(key.alias("offending_id")).agg(
        F.count("*").alias("row_count"),
        (F.min(value) != F.max(value)).alias("ambiguous"),
    )


def _report_violations(key_counts: DataFrame, **rules: Column) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return key_counts.select(
        F.explode(violations).alias("violation"), "offending_id", "row_count"
    )
