"""DuckDB SQL reference queries for the `fetching` plans."""

from airtally.plans.common_sql import VIDEO_PAGES, to_utc

_PENDING_CTE = """
pending AS (
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM video_pages)) AS snapshot_date, user_id
    FROM ended_streams
    EXCEPT SELECT snapshot_date, user_id FROM kept_attempts
)"""

_IS_LATEST_OF_DAY = (
    "row_number() OVER (PARTITION BY snapshot_date, id ORDER BY fetched_at DESC) = 1"
)

DAILY_VIDEO_SNAPSHOT = f"""
WITH {VIDEO_PAGES}, {_PENDING_CTE}
SELECT * EXCLUDE (fetched_at, user_name),
       snapshot_date NOT IN (SELECT snapshot_date FROM pending) AS day_complete
FROM fetched WHERE id IS NOT NULL AND user_id IN (SELECT user_id FROM ended_streams)
"""

FLATTEN_VIDEO_PAGES = f"""
WITH {VIDEO_PAGES}
SELECT * FROM fetched WHERE id IS NOT NULL
"""

VIDEO_FETCH_OUTCOMES = f"""
WITH {VIDEO_PAGES}
SELECT j.user_id, j.snapshot_date, j.attempt, pages, outcome,
       CASE WHEN outcome = 'complete' THEN listed END AS videos,
       j.attempt IS NOT DISTINCT FROM k.attempt AS kept
FROM judged j LEFT JOIN kept_attempts k USING (user_id, snapshot_date)
"""

VIDEO_RETRY_ROUNDS = f"""
WITH {VIDEO_PAGES},
tries AS (
    SELECT user_id, snapshot_date, j.attempt, k.attempt AS finish
    FROM judged j LEFT JOIN kept_attempts k USING (user_id, snapshot_date)
)
SELECT snapshot_date, attempt, count(*) AS asked, count(*) FILTER (finish = attempt) AS finished,
       count(*) FILTER (finish < attempt) AS refetched,
       (SELECT count(DISTINCT user_id) FROM tries u WHERE u.snapshot_date = t.snapshot_date
        AND (u.finish IS NULL OR u.finish > t.attempt)) AS remaining
FROM tries t GROUP BY snapshot_date, attempt
"""

PENDING_BROADCASTERS = f"""
WITH {VIDEO_PAGES}, {_PENDING_CTE}
SELECT snapshot_date, user_id, count(attempt) AS attempts, max(tried_at) AS last_tried_at
FROM pending LEFT JOIN judged USING (snapshot_date, user_id) GROUP BY ALL
"""

RATE_LIMIT_SERIES = f"""
WITH {VIDEO_PAGES}
SELECT row_number() OVER (ORDER BY fetched_at, user_id, snapshot_date, attempt, page_no) - 1
           AS request_no,
       user_id, fetched_at, ratelimit_remaining
FROM documents WHERE ratelimit_remaining IS NOT NULL
"""

TOP_BROADCASTERS = f"""
WITH {VIDEO_PAGES},
totals AS (
    SELECT snapshot_date, user_name, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views
    FROM fetched WHERE user_name IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, CAST(row_number() OVER ranking AS INTEGER) AS place, user_name, total_views
FROM totals
WINDOW ranking AS (PARTITION BY snapshot_date ORDER BY total_views DESC, user_name)
QUALIFY place <= 5
"""

VIEWS_BY_BROADCASTER = f"""
WITH taken AS (SELECT * FROM video_snapshots QUALIFY {_IS_LATEST_OF_DAY})
SELECT snapshot_date, user_name, count(*) AS videos,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views
FROM taken WHERE user_name IS NOT NULL GROUP BY ALL
"""

DAILY_VIEW_GAINS = f"""
WITH taken AS (SELECT * FROM video_snapshots WHERE view_count IS NOT NULL QUALIFY {_IS_LATEST_OF_DAY}),
days AS (
    SELECT t.user_id, t.snapshot_date, count(*) AS videos,
           CAST(coalesce(sum(t.view_count - e.view_count), 0) AS BIGINT) AS gain
    FROM taken t ASOF LEFT JOIN taken e ON e.id = t.id AND t.snapshot_date > e.snapshot_date
    GROUP BY ALL
)
SELECT *, (SELECT CAST(sum(w.gain) AS BIGINT) FROM days w WHERE w.user_id = d.user_id
           AND d.snapshot_date - w.snapshot_date BETWEEN 0 AND 6) AS gain_7d
FROM days d
"""

VIDEO_SNAPSHOT_CHANGES = f"""
WITH taken AS (SELECT * FROM video_snapshots QUALIFY {_IS_LATEST_OF_DAY}),
steps AS (
    SELECT snapshot_date AS today, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM taken GROUP BY snapshot_date QUALIFY previous IS NOT NULL
),
later AS (SELECT * FROM taken JOIN steps ON snapshot_date = today),
earlier AS (SELECT * FROM taken JOIN steps ON snapshot_date = previous)
SELECT today AS snapshot_date, id,
       CASE WHEN e.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'removed' ELSE 'edited' END
           AS change,
       coalesce(l.user_id, e.user_id) AS user_id,
       CASE WHEN l.id IS NULL THEN e.title ELSE l.title END AS title
FROM later l FULL JOIN earlier e USING (today, id)
WHERE e.id IS NULL OR l.id IS NULL OR l.title IS DISTINCT FROM e.title
   OR l.type IS DISTINCT FROM e.type OR l.duration IS DISTINCT FROM e.duration
"""

ARCHIVE_SURVIVAL = f"""
WITH archives AS (
    SELECT CAST({to_utc("min(created_at)")} AS DATE) AS born, min(snapshot_date) AS first_day,
           max(snapshot_date) AS last_day
    FROM video_snapshots GROUP BY id HAVING bool_or(type = 'archive')
),
missed AS (
    SELECT *, (SELECT min(snapshot_date) FROM video_snapshots WHERE snapshot_date > last_day) AS day
    FROM archives
),
ages AS (
    SELECT CAST(day - born AS INTEGER) AS age_days, count(*) AS vanished
    FROM missed WHERE day IS NOT NULL GROUP BY 1
),
risks AS (
    SELECT age_days, count(*) AS at_risk, vanished
    FROM ages JOIN missed
        ON first_day - born < age_days AND age_days <= coalesce(day, last_day) - born
    GROUP BY ALL
)
SELECT *, product(1 - vanished / at_risk) OVER (ORDER BY age_days) AS survival FROM risks
"""
