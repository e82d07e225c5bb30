"""DuckDB SQL reference queries for the `timelines` plans."""

from airtally.plans.common_sql import LENGTH_S, STREAMS, seconds


def _build_concurrency_sql(predicate: str) -> str:
    return f"""
WITH {STREAMS},
spans AS (
    SELECT {seconds("started_at")} AS start_s, {seconds("_custom_ended_at")} AS end_s
    FROM all_streams WHERE {predicate}
),
grid AS (
    SELECT min(start_s) AS t0,
           unnest(range(CAST(floor((max(end_s) - min(start_s)) / 300) + 2 AS BIGINT))) AS k
    FROM spans
)
SELECT make_timestamp((t0 + 300 * k) * 1000000) AS bucket_start, count(start_s) AS n_streams
FROM grid LEFT JOIN spans
    ON end_s >= start_s AND start_s < t0 + 300 * (k + 1) AND end_s > t0 + 300 * k
GROUP BY t0, k
"""


CONCURRENT_STREAMS = _build_concurrency_sql("cohort = 'tagIds_tags'")

CONCURRENT_STREAMS_BETWEEN = _build_concurrency_sql(
    "cohort = 'tagIds' AND started_at > TIMESTAMP '2024-01-10' "
    "AND started_at < TIMESTAMP '2024-01-13'"
)

DISCOVERY_OVER_TIME = f"""
WITH {STREAMS}
SELECT user_id, min(started_at) AS first_started_at,
       row_number() OVER (ORDER BY min(started_at), user_id) AS discovered
FROM streams GROUP BY user_id
"""

DISCOVERY_OVER_STREAMS = f"""
WITH {STREAMS},
numbered AS (SELECT *, row_number() OVER (ORDER BY started_at, id) - 1 AS n FROM streams)
SELECT user_id, arg_min(id, n) AS first_stream_id, min(n) AS stream_no,
       row_number() OVER (ORDER BY min(n)) - 1 AS discovery_no
FROM numbered GROUP BY user_id
"""

DISCOVERY_CURVE_FIT = f"""
WITH {STREAMS},
numbered AS (
    SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY started_at, id) AS n,
           row_number() OVER (PARTITION BY cohort, user_id ORDER BY started_at, id) = 1 AS is_debut
    FROM all_streams
),
curve AS (
    SELECT *, count(*) FILTER (is_debut) OVER (PARTITION BY cohort ORDER BY n) AS d FROM numbered
),
fits AS (
    SELECT cohort, max(n) AS streams, max(d) AS broadcasters,
           CASE WHEN count(*) > 1 THEN regr_intercept(ln(d), ln(n)) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_slope(ln(d), ln(n)) END AS exponent
    FROM curve GROUP BY cohort
)
SELECT *, exp(intercept + exponent * ln(2 * streams)) AS at_double FROM fits
"""

BROADCASTER_RETENTION = f"""
WITH {STREAMS},
weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', started_at) AS DATE) AS week FROM streams
),
chances AS (
    SELECT user_id, min(week) AS first_week,
           CAST(unnest(range(((SELECT max(week) FROM weeks) - min(week)) // 7 + 1)) AS INTEGER)
               AS weeks_later
    FROM weeks GROUP BY user_id
)
SELECT first_week, weeks_later, count(*) AS discovered, count(week) AS active,
       count(week) / count(*) AS retention
FROM chances c LEFT JOIN weeks w ON w.user_id = c.user_id AND week = first_week + 7 * weeks_later
GROUP BY first_week, weeks_later
"""

TOP_GAMES_BY_DAY = f"""
WITH {STREAMS},
games AS (
    SELECT CAST(started_at AS DATE) AS start_day, game_id,
           last(game_name ORDER BY started_at, id) AS game_name,
           CAST(sum(greatest({LENGTH_S}, 0)) AS BIGINT) AS airtime_s,
           count(*) AS streams, count(DISTINCT user_id) AS broadcasters
    FROM streams WHERE game_id IS NOT NULL GROUP BY 1, 2
)
SELECT start_day,
       CAST(row_number() OVER (PARTITION BY start_day ORDER BY airtime_s DESC, game_id) AS INTEGER)
           AS place,
       game_id, game_name, airtime_s, streams, broadcasters
FROM games QUALIFY place <= 10
"""

WEEKLY_AIRTIME = f"""
WITH {STREAMS},
hours AS (
    SELECT user_id, date_trunc('second', started_at) AS since,
           date_trunc('second', _custom_ended_at) AS until,
           unnest(range(date_trunc('hour', started_at), _custom_ended_at, INTERVAL 1 HOUR)) AS h
    FROM streams
),
pieces AS (
    SELECT user_id, (isodow(h) - 1) * 24 + hour(h) AS slot,
           date_diff('second', greatest(since, h), least(until, h + INTERVAL 1 HOUR)) AS covered
    FROM hours WHERE covered > 0
)
SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday_no, CAST(slot % 24 AS INTEGER) AS hour_no,
       CAST(coalesce(sum(covered), 0) AS BIGINT) AS airtime_s,
       count(DISTINCT user_id) AS broadcasters
FROM range(168) slots(slot) LEFT JOIN pieces USING (slot) GROUP BY slot
"""
