"""DuckDB SQL reference queries for the `tag_share` plans."""

from airtally.plans.common_sql import (
    DAY_FILES,
    DURATION_S,
    STREAMS,
    VIDEO_PAGES,
    VIDEOS,
    seconds,
)

_SHARES_CTES = """
bounds AS (SELECT min(started_at) AS window_start, max(started_at) AS window_end FROM streams),
relevant AS (
    SELECT v.*, EXISTS (SELECT 1 FROM streams s WHERE s.id = v.stream_id) AS matched
    FROM videos v JOIN bounds ON created_at BETWEEN window_start AND window_end
    WHERE type = 'archive'
),
shares AS (
    SELECT user_id, avg(CAST(matched AS INTEGER)) AS tag_share, count(*) AS stream_number
    FROM relevant WHERE duration_s > 900 GROUP BY user_id
)"""

BROADCASTER_TAG_SHARE = f"""
WITH {STREAMS}, {VIDEOS}, {_SHARES_CTES}
SELECT user_id, user_login, user_name, tag_share, stream_number
FROM shares JOIN relevant USING (user_id) WHERE duration_s > 900
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
"""

TAG_SHARE_FROM_RAW_INPUTS = f"""
WITH {DAY_FILES}, {VIDEO_PAGES},
streams AS (SELECT * FROM file_streams WHERE cohort = 'tagIds_tags'),
videos AS (
    SELECT *, {DURATION_S} AS duration_s FROM fetched WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY view_count DESC NULLS LAST,
        fetched_at DESC, user_id DESC, page_no DESC, item_no DESC) = 1
), {_SHARES_CTES}
SELECT * FROM shares
"""


def _build_histogram_sql(column: str) -> str:
    return f"""
WITH {STREAMS}, {VIDEOS}, {_SHARES_CTES},
points AS (SELECT CAST({column} AS DOUBLE) AS x FROM shares),
extent AS (
    SELECT min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
           max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
    FROM points
),
edges AS (
    SELECT CAST(bin AS INTEGER) AS bin, lo + (bin + 1) * ((hi - lo) / 100) AS upper_edge
    FROM (SELECT *, unnest(range(100)) AS bin FROM extent WHERE lo IS NOT NULL)
)
SELECT bin, upper_edge,
       (SELECT avg(CAST(x < upper_edge OR bin = 99 AS INTEGER)) FROM points) AS cumulative_share
FROM edges
"""


TAG_SHARE_HISTOGRAM = _build_histogram_sql("tag_share")

STREAM_NUMBER_HISTOGRAM = _build_histogram_sql("stream_number")

MATCH_VIDEOS_TO_STREAMS = f"""
WITH {STREAMS}, {VIDEOS}, {_SHARES_CTES}
SELECT v.id, v.user_id, v.stream_id, v.duration_s, v.matched, s.game_name, s.viewer_count
FROM relevant v LEFT JOIN streams s ON s.id = v.stream_id
"""

VIDEO_FUNNEL = f"""
WITH {STREAMS}, {VIDEOS}, {_SHARES_CTES}
SELECT window_start, window_end,
       (SELECT count(*) FROM videos) AS videos,
       (SELECT count(*) FROM videos WHERE type = 'archive') AS archives,
       (SELECT count(*) FROM relevant) AS in_window,
       (SELECT count(*) FROM relevant WHERE duration_s > 900) AS long_enough
FROM bounds
"""

DURATION_CDF = f"""
WITH {STREAMS}, {VIDEOS}, {_SHARES_CTES},
grid AS (
    SELECT 'hours' AS preset, 3600 AS unit_s, unnest(generate_series(0, 43200, 300)) AS threshold_s
    UNION ALL SELECT 'minutes', 60, unnest(generate_series(0, 1800, 30))
)
SELECT preset, threshold_s, threshold_s / unit_s AS threshold, count(id) AS videos,
       count(id) / (SELECT nullif(count(*), 0) FROM relevant) AS share
FROM grid LEFT JOIN relevant ON duration_s <= threshold_s
GROUP BY preset, threshold_s, unit_s
"""

ARCHIVE_COVERAGE = f"""
WITH {STREAMS}, {VIDEOS}
SELECT s.user_id, count(DISTINCT s.id) AS streams, count(DISTINCT v.stream_id) AS archived,
       count(DISTINCT s.id) FILTER (v.fetched_at <= s._custom_ended_at + INTERVAL 24 HOUR)
           AS caught_in_a_day,
       count(DISTINCT v.stream_id) / count(DISTINCT s.id) AS coverage
FROM streams s LEFT JOIN snapshots v ON v.stream_id = s.id AND v.type = 'archive'
GROUP BY s.user_id
"""

END_TIME_ERROR = f"""
WITH {STREAMS}, {VIDEOS},
ends AS (
    SELECT s.id, s.user_id, s._custom_ended_at AS last_seen_at,
           max(v.created_at + to_seconds(v.duration_s)) AS archive_ended_at
    FROM streams s JOIN snapshots v ON v.stream_id = s.id AND v.type = 'archive'
    WHERE v.duration_s IS NOT NULL AND s._custom_ended_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, {seconds("archive_ended_at")} - {seconds("last_seen_at")} AS error_s FROM ends
"""
