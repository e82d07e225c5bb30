"""Survival analysis of archived videos, using the Kaplan-Meier estimator with delayed entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from airtally.functions.times import utc_date
from airtally.operators.relational import total
from airtally.operators.series import sum_overlapping_weights
from airtally.workspace import materialize

# Sentinel for log(0): the exponential of any sum that includes it underflows to exactly zero.
_LOG_OF_ZERO = -1000.0
_SPAN_COLUMNS = ("first", "stop", "weight")


def compute_archive_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Count `archives` by `entry` age, `exit` age and whether they `vanished`.

    An archive has vanished if any snapshot was taken after its last appearance, and it exits on
    the first such date. Temporary absences and days without a snapshot do not count as removals.
    """
    archive_counts = (
        snapshots.groupBy("id")
        .agg(
            bool_or(col("type") == "archive").alias("is_archive"),
            utc_date(F.min("created_at")).alias("born"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
        .filter("is_archive")
        .groupBy("born", "first_day", "last_day")
        .count()
    )
    snapshot_dates = snapshots.select(collect_set("snapshot_date")).scalar()
    first_missing_date = array_min(
        F.filter("calendar", lambda day: day > col("last_day"))
    )
    return (
        archive_counts.withColumn("calendar", snapshot_dates)
        .withColumn("missed_on", first_missing_date)
        .groupBy(
            datediff("first_day", "born").alias("entry"),
            datediff(coalesce("missed_on", "last_day"), "born").alias("exit"),
            col("missed_on").isNotNull().alias("vanished"),
        )
        .agg(F.sum("count").alias("archives"))
    )


def compute_survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Compute the number `at_risk` and the `survival` probability at each age with removals.

    An archive is at risk for ages in (entry, exit]. Archives first observed late are thus
    left-truncated, and archives that are still online are right-censored.
    """
    lifetimes = materialize(lifetimes)
    age = col("slot")
    vanished = col("vanished")
    first = col("entry") + 1
    stop = col("exit") + 1
    # The grid must include every age at which the number at risk changes, not only event times.
    ages = lifetimes.withColumn(
        "slot", explode(array_distinct(array(first, "exit", stop)))
    )
    event_count = total(when(vanished & (age == col("exit")), col("archives"))).alias(
        "vanished"
    )
    risk_intervals = lifetimes.select(first, stop, "archives").toDF(*_SPAN_COLUMNS)
    at_risk = sum_overlapping_weights(
        risk_intervals, ages.groupBy(age).agg(event_count)
    ).filter(vanished > 0)
    event_table = materialize(at_risk.withColumnRenamed("weight", "at_risk"))
    log_factor = coalesce(log1p(-vanished / col("at_risk")), lit(_LOG_OF_ZERO))
    log_intervals = event_table.select(
        age, event_table.select(F.max(age) + 1).scalar(), log_factor
    ).toDF(*_SPAN_COLUMNS)
    return sum_overlapping_weights(log_intervals, event_table).select(
        age.cast("int").alias("age_days"),
        "at_risk",
        "vanished",
        exp("weight").alias("survival"),
    )
