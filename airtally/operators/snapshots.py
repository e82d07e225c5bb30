"""View metrics and change detection over the daily video snapshots.

Per-video windows run after `daily_states`, so they contain at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lag,
    lead,
    sort_array,
    struct,
    unix_date,
    when,
)

from airtally.operators.relational import (
    select_columns,
    last_per_key,
    pre_aggregate_hot_keys,
    top_k_per_group,
    total,
)


def daily_states(
    snapshots: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to the latest fetch per video and day, so refetches are not double-counted."""
    keys = ["id", "snapshot_date"]
    return last_per_key(
        select_columns(snapshots, [*keys, "fetched_at"], columns), keys, ["fetched_at"]
    )


def _get_daily_states_by_video(
    snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute `daily_states` with a shuffle and sort that a per-video window can reuse.

    Sorting first makes a video's rows adjacent, so repeated strings compress well in the shuffle.
    The partition count is explicit because adaptive query execution would otherwise mistake the
    small shuffle size for few rows and coalesce partitions.
    """
    projected = select_columns(
        snapshots, ["id", "snapshot_date", "fetched_at"], columns
    )
    sorted_df = projected.sortWithinPartitions("id", "snapshot_date")
    num_partitions = int(
        snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return daily_states(
        pre_aggregate_hot_keys(sorted_df, "id", daily_states).repartition(
            num_partitions, "id"
        )
    )


def aggregate_views_by_broadcaster(videos: DataFrame) -> DataFrame:
    """Count videos and sum their views per day and display name.

    View counts are cumulative, so they must not be summed across days.
    """
    return (
        videos.filter(col("user_name").isNotNull())
        .groupBy("snapshot_date", "user_name")
        .agg(count("*").alias("videos"), total("view_count").alias("total_views"))
    )


def top_broadcasters(videos: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` display names with the most total views on each day."""
    order = [desc("total_views"), "user_name"]
    top_k = top_k_per_group(
        aggregate_views_by_broadcaster(videos), ["snapshot_date"], order, k
    )
    return top_k.select("snapshot_date", "place", "user_name", "total_views")


def compute_daily_view_gains(snapshots: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day view gains per broadcaster.

    Each video's gain is measured against its previous non-null view count.
    """
    views = col("view_count")
    daily_views = daily_states(
        snapshots.filter(views.isNotNull()), ["user_id", "view_count"]
    )
    video_window = Window.partitionBy("id").orderBy("snapshot_date")
    week_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_views.withColumn("gain", views - lag(views).over(video_window))
        .groupBy("user_id", "snapshot_date")
        .agg(count("*").alias("videos"), total("gain").alias("gain"))
        .withColumn("gain_7d", F.sum("gain").over(week_window))
    )


def detect_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Detect videos 'added', 'removed' or 'edited' since the previous snapshot date."""
    day_index = col("day_no")
    calendar = col("calendar")
    snapshot_dates = snapshots.select("snapshot_date").distinct()
    states = (
        _get_daily_states_by_video(snapshots, ["user_id", "title", "type", "duration"])
        .withColumn(
            "calendar",
            snapshot_dates.select(sort_array(collect_list("snapshot_date"))).scalar(),
        )
        .withColumn(
            "day_no", array_position(calendar, col("snapshot_date")).cast("int") - 1
        )
        .withColumn("next_date", get(calendar, day_index + 1))
        .drop("calendar")
    )
    video_window = Window.partitionBy("id").orderBy("snapshot_date")
    content = struct("title", "type", "duration")
    in_previous = lag(day_index).over(video_window).eqNullSafe(day_index - 1)
    in_next = lead(day_index).over(video_window).eqNullSafe(day_index + 1)
    is_edited = in_previous & (lag(content).over(video_window) != content)
    classified = states.withColumns(
        {
            "today": when(~in_previous & (day_index > 0), "added").when(
                is_edited, "edited"
            ),
            "next_day": when(~in_next & col("next_date").isNotNull(), "removed"),
        }
    )

    def build_event(date_col: str, change_col: str) -> Column:
        return struct(
            col(date_col).alias("snapshot_date"), col(change_col).alias("change")
        )

    events = array(
        build_event("snapshot_date", "today"), build_event("next_date", "next_day")
    )
    return (
        classified.select("id", "user_id", "title", inline(events))
        .dropna(subset=["change"])
        .select("snapshot_date", "id", "change", "user_id", "title")
    )
