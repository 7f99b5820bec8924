"""Query entry points that run each report on the silver tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.log_span import LogSpan
from faultline.plans.gold import build_assets, build_fact
from faultline.plans.queries import create_seeded_warehouse
from faultline.reports import answers, estimates, fleet, star, trends
from faultline.sources import csv_export, metastore
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import materialize, new_scratch_folder
from faultline.sources.warehouse import Warehouse
from faultline.tables import GOLD_FACT


def total_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total number of equipment failures (question 1)."""
    return answers.total_failures(*_load_counts_and_assets(spark, sf_dir))


def asset_with_most_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the asset with the most failures (question 2)."""
    return answers.find_asset_with_most_failures(
        *_load_counts_and_assets(spark, sf_dir)
    )


def group_average_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return average failures per failing asset in each group, sorted by ascending group total (question 3)."""
    return answers.compute_group_average_failures(
        *_load_counts_and_assets(spark, sf_dir)
    )


def sensor_failure_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each asset's sensors by failure count, sorted by asset and rank (question 4)."""
    return answers.rank_sensors(*_load_counts_and_assets(spark, sf_dir)).orderBy(
        "asset_id", "rnk"
    )


def top_sensors_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each asset's top 10 sensors by failure count to CSV, and read the export back."""
    top_sensors = answers.build_top_sensors_sheet(
        *_load_counts_and_assets(spark, sf_dir)
    )
    export_dir = new_scratch_folder(spark, "export")
    csv_export.write_csv(top_sensors, export_dir)
    return csv_export.read_csv(spark, export_dir, top_sensors.schema)


def asset_failures_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failures per asset using Spark SQL over the star schema."""
    dataset = Dataset(spark, sf_dir)
    fact = build_fact(dataset.logs, dataset.relation)
    assets = build_assets(dataset.equipments)
    return star.run_sql(star.FAILURES_PER_ASSET_SQL, fact, assets)


def warehouse_layer_sql(
    spark: SparkSession, sf_dir: str, statement: str = star.LOG_TYPES_BY_LAYER_SQL
) -> DataFrame:
    """Write the five warehouse tables and run a SQL statement that references them as ``layer.table``.

    The default statement counts rows per log type in the silver and gold layers.
    """
    with metastore.tables_by_name(
        create_seeded_warehouse(Dataset(spark, sf_dir))
    ) as session:
        return materialize(session.sql(statement))


def recent_failure_details(
    spark: SparkSession, sf_dir: str, days: int = 7
) -> DataFrame:
    """Write the fact table and return failures from the last ``days`` days of logs, using partition pruning."""
    dataset = Dataset(spark, sf_dir)
    span = LogSpan.of(dataset.logs)
    fact = Warehouse.scratch(spark).store(
        GOLD_FACT, build_fact(dataset.logs, dataset.relation)
    )
    return star.get_failure_details(
        fact, build_assets(dataset.equipments), span.start_of_last(days), span.last
    )


def failure_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failure metrics at the fleet, group, asset and sensor levels."""
    dataset = Dataset(spark, sf_dir)
    return fleet.build_failure_rollup(
        dataset.logs, dataset.relation, build_assets(dataset.equipments)
    )


def asset_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of maintenance metrics per registered asset."""
    dataset = Dataset(spark, sf_dir)
    return fleet.build_asset_scorecard(
        dataset.logs, dataset.relation, build_assets(dataset.equipments)
    )


def failure_pareto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a Pareto analysis of failures by sensor."""
    return fleet.build_failure_pareto(Dataset(spark, sf_dir).logs)


def daily_failure_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily failure counts per asset, with missing dates zero-filled."""
    dataset = Dataset(spark, sf_dir)
    return trends.compute_daily_failure_trend(dataset.logs, dataset.relation)


def weekly_asset_rank_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank assets by weekly failure count, with the week-over-week rank change."""
    dataset = Dataset(spark, sf_dir)
    return trends.compute_weekly_asset_rank_shift(dataset.logs, dataset.relation)


def approx_failing_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and use only those to estimate distinct failing sensors per day, per week and overall."""
    sketches = estimates.sketch_failing_sensors(Dataset(spark, sf_dir).logs)
    stored_sketches = Warehouse.scratch(spark).store(
        estimates.FAILING_SENSOR_SKETCHES, sketches
    )
    return estimates.estimate_failing_sensors_per_period(stored_sketches)


def approx_measurement_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate temperature and vibration percentiles per equipment group."""
    dataset = Dataset(spark, sf_dir)
    return estimates.estimate_measurement_quantiles(
        dataset.logs, dataset.relation, build_assets(dataset.equipments)
    )


def approx_frequent_failing_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return heavy-hitter sensors with their estimated failure counts."""
    return estimates.find_frequent_failing_sensors(Dataset(spark, sf_dir).logs)


def _load_counts_and_assets(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, sf_dir)
    return answers.count_failures_in_silver(
        dataset.logs, dataset.relation
    ), build_assets(dataset.equipments)
