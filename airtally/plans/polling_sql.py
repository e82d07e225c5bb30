"""DuckDB SQL reference queries for the `polling` plans."""

from airtally.plans.common_sql import (
    SIGHTINGS,
    STREAM_PAGES,
    endings,
    join_tags,
    seconds,
    to_utc,
)

_LATEST_POLL_SQL = "SELECT max(poll_seq) FROM polls"

_DEDUPED_SIGHTINGS_CTE = """
taken AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (PARTITION BY id, poll_seq ORDER BY page_no DESC) = 1
)"""

FLATTEN_STREAM_PAGES = f"""
WITH {STREAM_PAGES}
SELECT * EXCLUDE (tag_ids) REPLACE ({join_tags("tags")} AS tags) FROM listings
"""

POLL_STATS = f"""
WITH {STREAM_PAGES}, {endings("SELECT max(poll_seq) FROM fetches")}
SELECT poll_seq, CAST(sum(pages) AS BIGINT) AS pages,
       (SELECT count(*) FROM tagged t WHERE t.poll_seq = f.poll_seq) AS tagged,
       (SELECT count(*) FROM endings WHERE last_poll = f.poll_seq - 5) AS ended
FROM fetches f GROUP BY poll_seq
"""

BACKFILL_ENDED_STREAMS = f"""
WITH {SIGHTINGS}, {endings(_LATEST_POLL_SQL)}
SELECT id, last_poll, last_poll + 5 AS emitted_poll, * EXCLUDE (id, last_poll) FROM endings
"""

SNAPSHOT_DEPARTURES = f"""
WITH {SIGHTINGS},
followed AS (
    SELECT id, poll_seq, user_id, title, viewer_count,
           (SELECT min(q.poll_seq) FROM presence q WHERE q.id = p.id AND q.poll_seq > p.poll_seq)
               AS returned_poll
    FROM presence p
)
SELECT *, returned_poll - poll_seq - 1 AS missed_polls FROM followed
WHERE returned_poll IS DISTINCT FROM poll_seq + 1 AND poll_seq < ({_LATEST_POLL_SQL})
"""

RECENTLY_LIVE_STREAMS = f"""
WITH {SIGHTINGS}
SELECT id, poll_seq, page_no, user_id, title, viewer_count, started_at,
       ({_LATEST_POLL_SQL}) - max(poll_seq) OVER (PARTITION BY id) AS misses
FROM tagged WHERE ({_LATEST_POLL_SQL}) - poll_seq BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_seq, page_no) = 1
"""

SINGLETON_IDS = f"""
WITH {SIGHTINGS},
listed AS (SELECT DISTINCT id, poll_seq, page_no FROM tagged),
bag AS (
    SELECT p.poll_seq, id, 'older' AS side FROM polls p JOIN listed l ON l.poll_seq = p.poll_seq - 5
    UNION ALL
    SELECT DISTINCT p.poll_seq, id, 'recent'
    FROM polls p JOIN listed l ON l.poll_seq BETWEEN p.poll_seq - 4 AND p.poll_seq
)
SELECT poll_seq, id, min(side) AS side FROM bag GROUP BY poll_seq, id HAVING count(*) = 1
"""

MISS_LIMIT_SENSITIVITY = f"""
WITH {SIGHTINGS},
trials AS (SELECT id, poll_seq, unnest(range(1, 11)) AS m FROM presence),
declared AS (
    SELECT m,
           EXISTS (SELECT 1 FROM presence q WHERE q.id = t.id AND q.poll_seq > t.poll_seq) AS back
    FROM trials t
    WHERE poll_seq + m <= ({_LATEST_POLL_SQL}) AND NOT EXISTS (
        SELECT 1 FROM presence q
        WHERE q.id = t.id AND q.poll_seq BETWEEN t.poll_seq + 1 AND t.poll_seq + m)
)
SELECT CAST(m AS INTEGER) AS miss_limit, count(back) AS endings,
       count(*) FILTER (back) AS premature, avg(CAST(back AS INTEGER)) AS premature_share
FROM range(1, 11) limits(m) LEFT JOIN declared USING (m) GROUP BY m
"""

POLL_OUTAGES = f"""
WITH timed AS (SELECT poll_seq, {to_utc("polled_at")} AS polled_at FROM polls),
gaps AS (
    SELECT poll_seq, lead(poll_seq) OVER (ORDER BY poll_seq) AS next_poll_seq, polled_at,
           lead({seconds("polled_at")}) OVER (ORDER BY poll_seq) - {seconds("polled_at")} AS gap_s
    FROM timed
),
lives AS (SELECT id, poll_seq, max(poll_seq) OVER (PARTITION BY id) AS last_poll FROM sightings)
SELECT gaps.*, count(DISTINCT id) AS live_before,
       count(DISTINCT id) FILTER (last_poll = gaps.poll_seq) AS never_seen_again
FROM gaps LEFT JOIN lives ON lives.poll_seq = gaps.poll_seq WHERE gap_s > 900 GROUP BY ALL
"""

STREAM_AUDIENCE = f"""
WITH {SIGHTINGS}, {_DEDUPED_SIGHTINGS_CTE}
SELECT id, last(user_id ORDER BY poll_seq) AS user_id, count(*) AS polls_seen,
       count(*) FILTER (is_tagged) AS tagged_polls, max(viewer_count) AS peak_viewers,
       first(poll_seq ORDER BY viewer_count DESC, poll_seq) FILTER (viewer_count IS NOT NULL)
           AS peak_poll,
       avg(viewer_count) AS mean_viewers, last(viewer_count ORDER BY poll_seq) AS last_viewers
FROM taken GROUP BY id
"""

STREAM_GAME_SEGMENTS = f"""
WITH {SIGHTINGS}, {_DEDUPED_SIGHTINGS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_seq)
              - row_number() OVER (PARTITION BY id, game_id ORDER BY poll_seq) AS island
    FROM taken
)
SELECT id,
       CAST(row_number() OVER (PARTITION BY id ORDER BY min(poll_seq)) AS INTEGER) AS segment_no,
       game_id, min(poll_seq) AS first_poll, max(poll_seq) AS last_poll, count(*) AS polls_seen,
       max(viewer_count) AS peak_viewers
FROM islands GROUP BY id, game_id, island
"""
