"""How long the assets of a group run after an incident before the next one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR, period_index
from faultline.operators.joins import look_up
from faultline.operators.log_span import latest_log_time
from faultline.reliability.incidents import build_incident_timeline
from faultline.sources.scratch import materialize

MIN_COMPLETED_INTERVALS = 10
MAX_FIT_ITERATIONS = 100
FIT_TOLERANCE = 1e-10


def compute_uptime_intervals(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Per ``group_name`` and ``length`` in microseconds: its ``spells``, and how many of them ``completed``.

    A spell runs from the end of an incident to the asset's next one. An asset's last spell is censored:
    all that is known is that it outlasts the logs. A spell counts for each group that its asset is in.
    """
    spell_end = F.coalesce("next_at", latest_log_time(logs))
    spells = build_incident_timeline(logs, relation).select(
        "asset_id", "next_at", (spell_end - F.col("last_at")).alias("length")
    )
    return (
        spells.join(assets.select("asset_id", "group_name").distinct(), "asset_id")
        .groupBy("group_name", "length")
        .agg(F.count("*").alias("spells"), F.count("next_at").alias("completed"))
    )


def compute_survival_curves(spells: DataFrame) -> DataFrame:
    """Each group's Kaplan-Meier curve in whole hours. The windows see one row per hour of spell length."""
    group = Window.partitionBy("group_name")
    return (
        spells.groupBy(
            "group_name",
            period_index(F.col("length") + HOUR - 1, HOUR).alias("spell_hours"),
        )
        .agg(F.sum("spells").alias("spells"), F.sum("completed").alias("completed"))
        .withColumn(
            "at_risk", F.sum("spells").over(group.orderBy(F.desc("spell_hours")))
        )
        .filter(F.col("completed") > 0)
        .select("group_name", "spell_hours", "at_risk", "completed")
        .withColumn(
            "survival",
            F.product(1 - F.col("completed") / F.col("at_risk")).over(
                group.orderBy("spell_hours")
            ),
        )
    )


def fit_weibull(spells: DataFrame) -> DataFrame:
    """The maximum-likelihood Weibull law of each group with enough completed spells of different lengths.

    ``weibull_k`` below 1 means that the risk is highest just after an incident; above 1, that it grows with
    running time. The scale follows from ``k``, which leaves one equation per group. All groups solve
    theirs together by Newton's method, with one aggregation over the spells per step.
    """
    # The name travels in a struct so that the null group joins like any other.
    group = F.struct("group_name").alias("group")
    ln_hours = F.log(F.col("length") / HOUR).alias("ln_hours")
    lengths = materialize(
        spells.filter(F.col("length") > 0).select(
            group, ln_hours, "spells", "completed"
        )
    )
    fits = materialize(_initialise_fit(lengths))
    for _ in range(MAX_FIT_ITERATIONS):
        fits = materialize(_newton_step(lengths, fits))
        if fits.filter(F.col("relative_step") > FIT_TOLERANCE).isEmpty():
            return fits.select(
                "group.group_name",
                F.col("all_completed").alias("completed"),
                F.col("all_censored").alias("censored"),
                (1 / F.col("spread")).alias("weibull_k"),
                "scale_hours",
            )
    raise RuntimeError(f"the Weibull fit did not settle in {MAX_FIT_ITERATIONS} passes")


def _initialise_fit(lengths: DataFrame) -> DataFrame:
    """Each group's totals, and a ``spread`` (1 / k) with the bounds between which the true one lies."""
    completed_length = F.when(F.col("completed") > 0, F.col("ln_hours"))
    return (
        lengths.groupBy("group")
        .agg(
            F.sum("completed").alias("all_completed"),
            F.sum(F.col("spells") - F.col("completed")).alias("all_censored"),
            F.max("ln_hours").alias("ln_longest"),
            F.try_divide(
                F.sum(F.col("ln_hours") * F.col("completed")), F.sum("completed")
            ).alias("ln_typical"),
            (F.min(completed_length) < F.max(completed_length)).alias("varied"),
        )
        .filter(F.col("varied") & (F.col("all_completed") >= MIN_COMPLETED_INTERVALS))
        .withColumns(
            {"low": F.lit(0.0), "high": F.col("ln_longest") - F.col("ln_typical")}
        )
        .withColumn("spread", F.col("high") / 3)
    )


def _newton_step(lengths: DataFrame, fits: DataFrame) -> DataFrame:
    """Move each spread towards the root of: spread = mean of ln t weighted by t^k, minus that of completed t."""
    state = [
        "group",
        "all_completed",
        "all_censored",
        "ln_longest",
        "ln_typical",
        "low",
        "high",
        "spread",
    ]
    spread = F.col("spread")
    # Lengths are taken relative to the longest, so that no power of them overflows.
    x = F.col("ln_hours") - F.col("ln_longest")
    weight = F.col("spells") * F.exp(x / spread)
    mean = F.sum(weight * x) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * x * x) / F.sum(weight) - mean * mean, F.lit(0.0)
    )
    excess = spread - (mean + F.col("ln_longest") - F.col("ln_typical"))
    scale = F.exp(
        F.col("ln_longest") + spread * F.log(F.sum(weight) / F.col("all_completed"))
    )

    step = F.col("step")
    low = F.col("low")
    high = F.col("high")
    inside = (spread - step > low) & (spread - step <= high) | (
        F.abs(step) <= FIT_TOLERANCE * spread
    )
    return (
        look_up(lengths, fits.select(*state), ["group"])
        .groupBy(*state)
        .agg(
            (excess / (1 + variance / (spread * spread))).alias("step"),
            scale.alias("scale_hours"),
        )
        .withColumns(
            {
                "low": F.when(step < 0, spread).otherwise(low),
                "high": F.when(step > 0, spread).otherwise(high),
            }
        )
        .withColumns(
            {
                "spread": F.when(inside, spread - step).otherwise((low + high) / 2),
                "relative_step": F.abs(step) / spread,
            }
        )
    )
