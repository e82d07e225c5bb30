"""SCD Type 2 history of each broadcaster's login and display name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from airtally.operators.ordering import SLICE_COLUMN, assign_range_slices
from airtally.operators.relational import union_by_name


def extract_name_observations(streams: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one `name` per broadcaster and `seen_at`, taking the maximum if records conflict."""
    observations = union_by_name(
        streams.withColumnRenamed("started_at", "seen_at"),
        snapshots.withColumnRenamed("fetched_at", "seen_at"),
    )
    return (
        observations.dropna(subset=["user_login", "user_name"])
        .groupBy("user_id", "seen_at")
        .agg(F.max(struct("user_login", "user_name")).alias("name"))
    )


def build_name_history(observations: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a name, valid until the broadcaster's next run starts.

    To handle skew, a broadcaster's observations may span several range slices. Runs are detected
    within each slice, then merged across slice boundaries using a one-row summary per slice.
    """
    partition_cols = ["user_id", SLICE_COLUMN]
    slice_window = Window.partitionBy(*partition_cols).orderBy("seen_at")
    runs = (
        assign_range_slices(observations, ["user_id", "seen_at"])
        .withColumn("repeats", lag("name").over(slice_window).eqNullSafe(col("name")))
        .filter(~col("repeats"))
        .withColumns(
            {
                "run_no": row_number().over(slice_window),
                "next_at": lead("seen_at").over(slice_window),
            }
        )
    )
    slice_summaries = runs.groupBy(*partition_cols).agg(
        count("*").alias("runs"),
        F.min(struct("seen_at", "next_at", "name")).alias("head"),
        max_by("name", "seen_at").alias("last_name"),
    )
    user_window = Window.partitionBy("user_id").orderBy(SLICE_COLUMN)
    continues_previous_run = (
        lag("last_name").over(user_window).eqNullSafe(col("head.name"))
    )
    continued = col("continued")
    new_run_count = col("runs") - continued
    first_new_run_at = when(continued == 1, col("head.next_at")).otherwise(
        col("head.seen_at")
    )
    user_window_desc = Window.partitionBy("user_id").orderBy(desc(SLICE_COLUMN))
    later_slices_window = user_window_desc.rowsBetween(Window.unboundedPreceding, -1)
    slice_boundaries = slice_summaries.withColumn(
        "continued", continues_previous_run.cast("int")
    ).select(
        *partition_cols,
        continued,
        (F.sum(new_run_count).over(user_window) - col("runs")).alias("offset"),
        F.min(first_new_run_at).over(later_slices_window).alias("later_at"),
    )
    versions = runs.join(slice_boundaries, partition_cols).filter(
        col("run_no") > continued
    )
    return versions.select(
        "user_id",
        (col("offset") + col("run_no")).cast("int").alias("version_no"),
        "name.*",
        col("seen_at").alias("valid_from"),
        coalesce("next_at", "later_at").alias("valid_to"),
    )
