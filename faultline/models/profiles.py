"""Operating profiles: k-means over each sensor's usual temperature and strength of vibration."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import MEASURES, measure
from faultline.operators.ordering import with_overall_position
from faultline.sources.scratch import materialize

PROFILES = 4
MAX_PASSES = 200
# The profiles are final once no more than this share of the sensors would still change sides.
SETTLED_SHARE = 0.002

_AXES = {"x": "mean_temperature", "y": "mean_abs_vibration"}

Centre = tuple[float, float]


@dataclass(frozen=True)
class _Grouping:
    """The mean of each occupied profile, and the summed squared distance of the sensors to these."""

    centres: list[Centre]
    cost: float


def sensor_profiles(logs: DataFrame) -> DataFrame:
    """Each sensor's mean temperature and mean absolute vibration, and its ``profile``: 0 (coolest) to 3.

    Both means are standardised, so they weigh alike. k-means can get stuck in a poor grouping; the result is
    therefore never allowed to be worse than simply cutting the sensors into quarters by temperature.
    """
    points = _standardised_sensors(logs)
    centres = [(0.0, 0.0)]
    if not points.isEmpty():
        start = min(
            _k_means(points),
            _temperature_quarters(points),
            key=lambda grouping: grouping.cost,
        )
        centres = _settle(points, start.centres)
    return points.select(
        "sensor_code", *_AXES.values(), _nearest(centres).alias("profile")
    )


def _standardised_sensors(logs: DataFrame) -> DataFrame:
    readings = logs.select(
        "sensor_code", *(measure(name).alias(name) for name in MEASURES)
    ).dropna()
    # Exact sums give sensors with the same readings the very same means, in whatever order they are added.
    sensors = materialize(
        readings.groupBy("sensor_code").agg(
            (F.sum("temperature") / F.count("*"))
            .cast("double")
            .alias("mean_temperature"),
            (F.sum(F.abs("vibration")) / F.count("*"))
            .cast("double")
            .alias("mean_abs_vibration"),
        )
    )
    scales = sensors.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in _AXES.values()
        )
    ).first()
    return sensors.withColumns(
        {
            axis: (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for (axis, name), (mean, deviation) in zip(_AXES.items(), scales)
        }
    )


def _k_means(points: DataFrame) -> _Grouping:
    vectors = points.select(array_to_vector(F.array("x", "y")).alias("features"))
    model = KMeans(k=PROFILES, seed=0, maxIter=MAX_PASSES).fit(vectors)
    return _Grouping(
        sorted((float(x), float(y)) for x, y in model.clusterCenters()),
        model.summary.trainingCost,
    )


def _temperature_quarters(points: DataFrame) -> _Grouping:
    ordered = with_overall_position(points, ["mean_temperature", "sensor_code"])
    size = F.floor(F.col("group_size") / PROFILES)
    remainder = F.col("group_size") % PROFILES
    first_positions = (
        quarter * size + F.least(remainder, F.lit(quarter))
        for quarter in range(1, PROFILES)
    )
    return _measure(
        ordered,
        sum((F.col("position") >= first).cast("int") for first in first_positions),
    )


def _settle(points: DataFrame, centres: list[Centre]) -> list[Centre]:
    """Lloyd's passes until nearly every sensor is nearest to the mean of its own profile."""
    for _ in range(MAX_PASSES):
        means = _measure(points, _nearest(centres)).centres
        distance = F.array_min(_distances(means))
        moved, farthest, reach = points.agg(
            F.avg((_nearest(means) != _nearest(centres)).cast("int")),
            F.max_by(F.struct("x", "y"), distance),
            F.max(distance),
        ).first()
        if len(means) < PROFILES and reach > 1e-20:
            means.append(tuple(farthest))
        elif moved <= SETTLED_SHARE:
            return centres
        centres = sorted(means)
    raise RuntimeError(f"the profiles did not settle in {MAX_PASSES} passes")


def _measure(points: DataFrame, profile: Column) -> _Grouping:
    cost = (F.var_pop("x") + F.var_pop("y")) * F.count("*")
    profiles = sorted(
        points.groupBy(profile).agg(F.avg("x"), F.avg("y"), cost).collect()
    )
    return _Grouping(
        [(x, y) for _, x, y, _ in profiles], sum(row[-1] for row in profiles)
    )


def _distances(centres: list[Centre]) -> Column:
    return F.array(
        *(F.pow(F.col("x") - x, 2) + F.pow(F.col("y") - y, 2) for x, y in centres)
    )


def _nearest(centres: list[Centre]) -> Column:
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
