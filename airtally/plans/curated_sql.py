"""DuckDB reference SQL for the queries in `curated`."""

from airtally.plans.common_sql import (
    DAY_FILES,
    MOST_VIEWED_WINDOW,
    PROFILES,
    STREAMS,
    VIDEO_PAGES,
    VIDEOS,
    cell,
    csv_integer,
    json_field,
    integer,
    join_tags,
    timestamp,
)

_VIDEO_FIELDS = "id, stream_id, user_id, user_login, user_name, title, created_at, view_count, type, duration"

DAY_FILE_AUDIT = f"""
WITH {DAY_FILES}
SELECT folder, file_name, CAST(max(len(header)) AS INTEGER) AS header_fields,
       count(*) FILTER (record_no <> 0) AS records,
       count(*) FILTER (record_no <> 0 AND NOT fits) AS bad_shape,
       count(*) FILTER (record_no <> 0 AND fits AND id IS NULL) AS bad_id,
       count(id) FILTER (fits) - count(DISTINCT id) FILTER (fits) AS surplus
FROM records GROUP BY folder, file_name
"""

READ_STREAM_DAY_FILES = f"""
WITH {DAY_FILES}
SELECT * REPLACE ({join_tags("tag_ids")} AS tag_ids, {join_tags("tags")} AS tags) FROM stream_records
"""

CONSOLIDATE_STREAM_FILES = f"""
WITH {DAY_FILES}
SELECT cohort, id,
       row_number() OVER (PARTITION BY cohort ORDER BY started_at NULLS LAST, id) - 1 AS row_no,
       user_id, user_login, game_id, title, viewer_count, started_at, {join_tags("tags")} AS tags,
       is_mature, _custom_ended_at
FROM file_streams
"""

CONSOLIDATE_VIDEO_FILES = f"""
WITH {DAY_FILES},
typed AS (
    SELECT id,
           {csv_integer(cell("stream_id"))} AS stream_id,
           {csv_integer(cell("user_id"))} AS user_id,
           {cell("user_name")} AS user_name,
           {cell("title")} AS title,
           {cell("description")} AS description,
           {timestamp(cell("created_at"))} AS created_at,
           {csv_integer(cell("view_count"))} AS view_count,
           {cell("type")} AS type,
           {cell("duration")} AS duration
    FROM accepted WHERE folder = 'videos'
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY view_count DESC NULLS LAST, file_name DESC, record_no DESC) = 1
)
SELECT id, row_number() OVER (ORDER BY created_at NULLS LAST, id) - 1 AS row_no, * EXCLUDE (id)
FROM typed
"""

DEDUP_STREAMS = f"""
WITH {STREAMS}
SELECT cohort, id, row_number() OVER (PARTITION BY cohort ORDER BY started_at, id) - 1 AS row_no,
       user_id, user_name, game_id, title, viewer_count, started_at, _custom_ended_at, source_rows
FROM all_streams
"""

DEDUP_VIDEOS = f"""
WITH {VIDEOS}
SELECT id, row_number() OVER (ORDER BY created_at, id) - 1 AS row_no, stream_id, user_id, user_name,
       title, created_at, view_count, type, duration, snapshot_date
FROM videos
"""

DISTINCT_VIDEO_STATES = f"""
WITH {VIDEOS}
SELECT {_VIDEO_FIELDS}, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM snapshots GROUP BY ALL
"""

DUPLICATE_COUNTS = f"""
WITH stream_rows AS (
    SELECT cohort, id, count(*) OVER (PARTITION BY cohort, id) AS n FROM ended_streams
),
video_rows AS (
    SELECT id, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT DISTINCT {_VIDEO_FIELDS} FROM video_snapshots)
)
SELECT 'streams_' || cohort AS dataset, count(*) AS rows_read, count(*) AS rows_checked,
       count(DISTINCT id) AS ids, count(*) - count(DISTINCT id) AS surplus,
       count(DISTINCT id) FILTER (n > 1) AS repeated_ids
FROM stream_rows GROUP BY cohort
UNION ALL
SELECT 'videos', (SELECT count(*) FROM video_snapshots), count(*), count(DISTINCT id),
       count(*) - count(DISTINCT id), count(DISTINCT id) FILTER (n > 1)
FROM video_rows
"""

DATASET_SUMMARY = f"""
WITH {STREAMS}, {VIDEOS}
SELECT 'streams_' || cohort AS dataset, count(*) AS row_count,
       count(DISTINCT user_id) AS broadcasters,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM all_streams GROUP BY cohort
UNION ALL
SELECT 'videos', count(*), count(DISTINCT user_id), min(created_at), max(created_at) FROM videos
"""

REFRESH_CURATED_TABLES = f"""
WITH {PROFILES}
SELECT * FROM ({DATASET_SUMMARY})
UNION ALL
SELECT 'profiles', count(*), count(DISTINCT id), NULL, NULL FROM profiles
"""

APPEND_DAILY_STREAMS = f"""
WITH {STREAMS}
SELECT cohort, CAST(_custom_ended_at AS DATE) AS end_day, count(*) AS row_count,
       count(DISTINCT id) AS streams,
       count(*) FILTER (file_day IS DISTINCT FROM CAST(_custom_ended_at AS DATE)) AS misfiled
FROM ended GROUP BY 1, 2
"""

MERGE_DAY_FILES_INTO_STREAMS = f"""
WITH {STREAMS}, {DAY_FILES},
candidates AS (
    SELECT *, 'kept' AS origin FROM all_streams
    UNION ALL BY NAME SELECT *, 'updated' AS origin FROM file_streams
)
SELECT cohort, id,
       CASE WHEN min(origin) OVER (PARTITION BY cohort, id) = 'updated' THEN 'inserted'
            ELSE origin END AS action,
       user_id, title, viewer_count, started_at, _custom_ended_at
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY cohort, id ORDER BY _custom_ended_at DESC NULLS LAST, origin) = 1
"""

UPSERT_CURATED_VIDEOS = f"""
WITH {VIDEOS},
marked AS (
    SELECT *, snapshot_date = (SELECT max(snapshot_date) FROM snapshots) AS is_new FROM snapshots
)
SELECT id,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY id) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS action,
       stream_id, user_id, title, view_count, duration, snapshot_date
FROM marked QUALIFY row_number() OVER ({MOST_VIEWED_WINDOW}) = 1
"""

EXPORT_STREAMS_CSV = f"""
WITH {STREAMS}
SELECT cohort, id, game_id, nullif(title, '') AS title, is_mature, {join_tags("tags")} AS tags,
       strftime(started_at, '%Y-%m-%dT%H:%M:%SZ') AS started_text,
       strftime(_custom_ended_at, '%Y-%m-%dT%H:%M:%SZ') AS ended_text
FROM all_streams
"""

EXPORT_VIDEOS_CSV = f"""
WITH {VIDEOS}
SELECT id, stream_id, user_id, nullif(user_login, '') AS user_login,
       nullif(user_name, '') AS user_name, nullif(title, '') AS title,
       date_trunc('second', created_at) AS created_at, view_count, nullif(type, '') AS type,
       nullif(duration, '') AS duration
FROM videos
"""


def _build_video_columns(extract_field, parse_integer) -> str:
    """Build the SELECT list of video columns other than `id` from the given SQL builders."""
    names = "stream_id user_id user_login user_name title description created_at url viewable"
    names += " view_count language type duration muted_segments"
    parsers = dict.fromkeys(["stream_id", "user_id", "view_count"], parse_integer)
    parsers["created_at"] = timestamp
    return ", ".join(
        f"{parsers.get(name, str)(extract_field(name))} AS {name}"
        for name in names.split()
    )


_OFFSET, _DURATION = (integer(json_field(name)) for name in ("offset", "duration"))

UPDATE_VIDEO_CATALOG = f"""
WITH {DAY_FILES}, {VIDEO_PAGES},
offers AS (
    SELECT id, 'file' AS source, {_build_video_columns(cell, csv_integer)}, file_name, record_no
    FROM accepted WHERE folder = 'videos'
    UNION ALL BY NAME
    SELECT {integer(json_field("id"))} AS id, 'fetch' AS source,
           {_build_video_columns(lambda name: f"nullif({json_field(name)}, '')", integer)},
           snapshot_date, p.user_id AS asked_for, page_no, item_no
    FROM page_items p JOIN kept_attempts USING (user_id, snapshot_date, attempt)
),
winners AS (
    SELECT *, replace(muted_segments, chr(39), '"') AS listed,
           list_transform(json_extract(CASE WHEN json_valid(listed) THEN listed END, '$[*]'),
                          lambda item: {_OFFSET} || ':' || {_DURATION}) AS segments
    FROM offers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY view_count DESC NULLS LAST,
        snapshot_date DESC NULLS LAST, asked_for DESC, page_no DESC, item_no DESC,
        file_name DESC, record_no DESC) = 1
)
SELECT id, source, stream_id, user_id, user_login, user_name, title, description, created_at, url,
       viewable, view_count, language, type, duration,
       CASE WHEN list_count(segments) = len(segments)
            THEN list_aggregate(segments, 'string_agg', '|') END AS muted_segments
FROM winners
"""
