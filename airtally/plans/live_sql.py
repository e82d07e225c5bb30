"""DuckDB SQL reference queries for the final output tables of the `live` streaming jobs."""

from airtally.plans.common_sql import (
    SIGHTINGS,
    STREAM_PAGES,
    STREAMS,
    VIDEOS,
    endings,
    seconds,
    to_utc,
)

COLLECT_ENDED_STREAMS = f"""
WITH {STREAM_PAGES}, {endings("SELECT max(poll_seq) FROM fetches")}
SELECT * FROM endings
"""

DETECT_ENDED_STREAMING = f"""
WITH {SIGHTINGS},
clocks AS (SELECT max(poll_seq) AS clock FROM polls UNION ALL SELECT max(poll_seq) FROM seen),
{endings("SELECT min(clock) FROM clocks HAVING count(clock) = 2")}
SELECT * FROM endings
"""

STREAMING_TAGGED_SIGHTINGS = f"""
WITH {STREAM_PAGES}
SELECT poll_seq, id, user_id, game_id, title, viewer_count, polled_at FROM presence
"""

_STARTS_CTE = """
starts AS (
    SELECT * FROM tagged t
    WHERE NOT EXISTS (
        SELECT 1 FROM tagged q
        WHERE q.id = t.id AND q.poll_seq BETWEEN t.poll_seq - 5 AND t.poll_seq - 1)
    QUALIFY row_number() OVER (PARTITION BY id, poll_seq ORDER BY page_no) = 1
)"""

STREAMING_STARTED_STREAMS = f"""
WITH {SIGHTINGS}, {_STARTS_CTE}
SELECT id, poll_seq, user_id, title, polled_at,
       {seconds("polled_at")} - {seconds("started_at")} AS delay_s
FROM starts
"""

STREAMING_ENDED_SESSIONS = f"""
WITH {SIGHTINGS}, {_STARTS_CTE}
SELECT p.id, max(p.poll_seq) AS last_poll, s.poll_seq AS first_poll, count(*) AS polls_seen,
       max(p.viewer_count) AS peak_viewers, last(p.user_id ORDER BY p.poll_seq) AS user_id,
       last(p.title ORDER BY p.poll_seq) AS title,
       date_trunc('second', last(p.polled_at ORDER BY p.poll_seq)) AS _custom_ended_at
FROM presence p ASOF JOIN starts s ON s.id = p.id AND p.poll_seq >= s.poll_seq
GROUP BY p.id, s.poll_seq HAVING max(p.poll_seq) + 5 <= (SELECT max(poll_seq) FROM polls)
"""

STREAMING_POLL_STATUS = f"""
WITH {SIGHTINGS},
listed AS (SELECT DISTINCT id, poll_seq, page_no, is_tagged FROM seen)
SELECT poll_seq, {to_utc("polled_at")} AS polled_at, count(DISTINCT page_no) AS pages,
       count(*) FILTER (is_tagged) AS tagged
FROM polls LEFT JOIN listed USING (poll_seq) WHERE poll_seq % 30 = 0 GROUP BY 1, 2
"""

STREAMING_HOURLY_AUDIENCE = f"""
WITH {SIGHTINGS},
hourly AS (
    SELECT *, date_trunc('hour', polled_at) AS hour_start,
           sum(coalesce(viewer_count, 0)) OVER (PARTITION BY hour_start, game_id, poll_seq)
               AS viewers
    FROM presence
)
SELECT hour_start, game_id, count(DISTINCT id) AS streams,
       CAST(max(viewers) AS BIGINT) AS peak_viewers,
       count(*) FILTER (landed_at > polled_at + INTERVAL 10 MINUTE) AS late_rows
FROM hourly GROUP BY hour_start, game_id
"""

STREAMING_CURATED_STREAMS = f"""
WITH {STREAMS}
SELECT cohort, id, user_id, game_id, title, viewer_count, started_at, _custom_ended_at
FROM all_streams
"""

STREAMING_BROADCASTER_REGISTRY = f"""
WITH {SIGHTINGS}
SELECT user_id, last(user_login ORDER BY poll_seq, page_no, id) AS user_login,
       last(user_name ORDER BY poll_seq, page_no, id) AS user_name,
       min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at,
       count(DISTINCT id) AS streams
FROM tagged GROUP BY user_id
"""

STREAMING_ARCHIVE_MATCH = f"""
WITH {STREAMS}, {VIDEOS}
SELECT DISTINCT e.cohort, v.stream_id, e._custom_ended_at, v.id AS video_id, e.user_id
FROM ended e JOIN snapshots v ON v.stream_id = e.id AND v.type = 'archive'
WHERE v.fetched_at BETWEEN e._custom_ended_at AND e._custom_ended_at + INTERVAL 24 HOUR
"""
