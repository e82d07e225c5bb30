"""DuckDB fragments shared by the reference SQL statements.

Most constants define one or more CTEs over the input tables. Timestamps are first converted to
naive UTC, so results do not depend on DuckDB's session time zone.
"""

from airtally.config import TAG_ID, TAG_WORD


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def seconds(column: str) -> str:
    return f"CAST(epoch(date_trunc('second', {column})) AS BIGINT)"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def csv_integer(text: str) -> str:
    return integer(f"regexp_replace({text}, '[.]0$', '')")


def timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"""


def join_tags(tags: str) -> str:
    return f"""CASE WHEN {tags} IS NOT NULL
        THEN coalesce(list_aggregate({tags}, 'string_agg', '|'), '') END"""


def has_word(tags: str) -> str:
    upper_tags = f"list_transform({tags}, lambda tag: upper(tag))"
    return f"coalesce(list_contains({upper_tags}, '{TAG_WORD}'), false)"


def parse_string_list(text: str) -> str:
    """Build SQL that parses a bracketed list of quoted strings, unescaping token by token."""
    string_pattern = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
    tokens = r"regexp_extract_all(quoted[2:-2], '(?s)\\x..|\\u.{4}|\\U.{8}|\\.|.')"
    character = r"""CASE WHEN length(token) = 1 THEN token
        WHEN length(token) > 2 THEN chr(CAST('0x' || token[3:] AS INTEGER))
        ELSE translate(token[2], 'nrt', chr(10) || chr(13) || chr(9)) END"""
    characters = f"list_transform({tokens}, lambda token: {character})"
    unescaped = f"list_aggregate({characters}, 'string_agg', '')"
    return rf"""CASE WHEN regexp_full_match({text}, '\[(?:{string_pattern}(?:, ?{string_pattern})*)?\]')
        THEN list_transform(regexp_extract_all({text}, '{string_pattern}'),
                            lambda quoted: coalesce({unescaped}, '')) END"""


def cell(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def json_field(name: str) -> str:
    return f"json_extract_string(item, '$.{name}')"


def json_list_field(name: str) -> str:
    return f"""CASE WHEN json_type(item, '$.{name}') = 'ARRAY'
        THEN json_extract_string(item, '$.{name}[*]') END"""


HAS_TAG_ID = f"coalesce(list_contains(tag_ids, '{TAG_ID}'), false)"
IS_TAGGED = f"({HAS_TAG_ID} OR {has_word('tags')})"
LENGTH_S = f"({seconds('_custom_ended_at')} - {seconds('started_at')})"

DURATION_S = r"""
CASE WHEN duration <> '' AND regexp_full_match(duration, '(\d+h)?(\d+m)?(\d+s)?') THEN
    3600 * coalesce(TRY_CAST(regexp_extract(duration, '(\d+)h', 1) AS BIGINT), 0)
    + 60 * coalesce(TRY_CAST(regexp_extract(duration, '(\d+)m', 1) AS BIGINT), 0)
    + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)s', 1) AS BIGINT), 0)
END"""

STREAMS = f"""
ended AS (
    SELECT * REPLACE ({to_utc("started_at")} AS started_at,
                      {to_utc("_custom_ended_at")} AS _custom_ended_at)
    FROM ended_streams
),
all_streams AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, id) AS source_rows FROM ended
    QUALIFY row_number() OVER (
        PARTITION BY cohort, id ORDER BY _custom_ended_at DESC NULLS LAST) = 1
),
streams AS (SELECT * FROM all_streams WHERE cohort = 'tagIds_tags')"""

MOST_VIEWED_WINDOW = (
    "PARTITION BY id ORDER BY view_count DESC NULLS LAST, fetched_at DESC"
)

VIDEOS = f"""
snapshots AS (
    SELECT * REPLACE ({to_utc("created_at")} AS created_at, {to_utc("fetched_at")} AS fetched_at),
           {DURATION_S} AS duration_s
    FROM video_snapshots
),
videos AS (SELECT * FROM snapshots QUALIFY row_number() OVER ({MOST_VIEWED_WINDOW}) = 1)"""

SIGHTINGS = f"""
seen AS (
    SELECT * REPLACE ({to_utc("started_at")} AS started_at, {to_utc("polled_at")} AS polled_at,
                      {to_utc("landed_at")} AS landed_at),
           {IS_TAGGED} AS is_tagged
    FROM sightings
),
tagged AS (SELECT * FROM seen WHERE is_tagged),
presence AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY id, poll_seq ORDER BY page_no DESC) = 1
)"""

PROFILES = """
profiles AS (
    SELECT coalesce(a.id, c.broadcaster_id) AS id, coalesce(a.login, c.broadcaster_login) AS login,
           a.display_name, a.description, c.tags,
           CASE WHEN a.id IS NULL THEN 'channel' WHEN c.broadcaster_id IS NULL THEN 'user'
                ELSE 'both' END AS side
    FROM accounts a
    FULL JOIN channels c ON a.id = c.broadcaster_id AND a.login = c.broadcaster_login
)"""

_CSV_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

DAY_FILES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(csv_text, '{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*') THEN list_transform(
        regexp_extract_all(csv_text || ',', '({_CSV_CELL_PATTERN}),', 1),
        lambda raw: CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
    ) END AS cells
    FROM day_file_records WHERE ends_with(file_name, 'csv')
),
with_header AS (
    SELECT r.*, h.cells AS header, coalesce(len(r.cells) = len(h.cells), false) AS fits
    FROM split r
    LEFT JOIN split h ON h.record_no = 0 AND h.folder = r.folder AND h.file_name = r.file_name
),
records AS (SELECT *, {csv_integer(cell("id"))} AS id FROM with_header),
accepted AS (SELECT * FROM records WHERE record_no <> 0 AND fits AND id IS NOT NULL),
stream_records AS (
    SELECT folder AS cohort, file_name, record_no, id,
           {csv_integer(cell("user_id"))} AS user_id,
           {cell("user_login")} AS user_login,
           {cell("user_name")} AS user_name,
           {csv_integer(cell("game_id"))} AS game_id,
           {cell("game_name")} AS game_name,
           {cell("type")} AS type,
           {cell("title")} AS title,
           {csv_integer(cell("viewer_count"))} AS viewer_count,
           {timestamp(cell("started_at"))} AS started_at,
           {cell("language")} AS language,
           {cell("thumbnail_url")} AS thumbnail_url,
           {parse_string_list(cell("tag_ids"))} AS tag_ids,
           {parse_string_list(cell("tags"))} AS tags,
           CASE {cell("is_mature")} WHEN 'True' THEN true WHEN 'False' THEN false END AS is_mature,
           {timestamp(cell("_custom_ended_at"))} AS _custom_ended_at
    FROM accepted WHERE folder IN ('tagIds', 'tagIds_tags')
),
file_streams AS (
    SELECT * FROM stream_records
    QUALIFY row_number() OVER (PARTITION BY cohort, id
        ORDER BY _custom_ended_at DESC NULLS LAST, file_name DESC, record_no DESC) = 1
)"""


def _build_page_ctes(table: str) -> str:
    return f"""
documents AS (
    SELECT DISTINCT * REPLACE ({to_utc("fetched_at")} AS fetched_at,
                               CASE WHEN json_valid(body) THEN body END AS body)
    FROM {table}
),
responses AS (
    SELECT *, json_extract(body, '$.data[*]') AS items,
           coalesce(json_type(body, '$.data') = 'ARRAY', false) AS has_data,
           has_data AND coalesce(json_type(body, '$.pagination') = 'OBJECT', false) AS sound,
           sound AND len(json_keys(body, '$.pagination')) = 0 AS is_last
    FROM documents
),
page_items AS (
    SELECT * EXCLUDE (body, items), unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_no
    FROM responses WHERE has_data
)"""


STREAM_PAGES = f"""{_build_page_ctes("stream_pages")},
fetches AS (
    SELECT poll_seq, request_key, attempt, count(*) AS pages,
           date_trunc('second', max(fetched_at)) AS polled_at
    FROM responses GROUP BY ALL HAVING bool_and(sound) AND bool_or(is_last)
),
listings AS (
    SELECT poll_seq, request_key, attempt, page_no, item_no,
           {integer(json_field("id"))} AS id,
           {integer(json_field("user_id"))} AS user_id,
           {json_field("user_name")} AS user_name,
           {integer(json_field("game_id"))} AS game_id,
           {json_field("title")} AS title,
           {integer(json_field("viewer_count"))} AS viewer_count,
           {timestamp(json_field("started_at"))} AS started_at,
           CASE WHEN json_type(item, '$.is_mature') = 'BOOLEAN'
                THEN {json_field("is_mature")} = 'true' END AS is_mature,
           {json_list_field("tags")} AS tags,
           {json_list_field("tag_ids")} AS tag_ids,
           polled_at
    FROM page_items JOIN fetches USING (poll_seq, request_key, attempt)
    WHERE id IS NOT NULL AND {json_field("type")} = 'live' AND {json_field("language")} = 'fr'
),
tagged AS (SELECT * FROM listings WHERE {IS_TAGGED}),
presence AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY id, poll_seq
        ORDER BY request_key DESC, attempt DESC, page_no DESC, item_no DESC) = 1
)"""

VIDEO_PAGES = f"""{_build_page_ctes("video_pages")},
judged AS (
    SELECT user_id, snapshot_date, attempt, count(*) AS pages, max(fetched_at) AS tried_at,
           CAST(sum(len(items)) AS BIGINT) AS listed,
           CASE WHEN NOT bool_and(sound) THEN 'bad_body'
                WHEN bool_or(len(items) > 0 AND len(json_extract(body, '$.data[*].stream_id')) = 0)
                    THEN 'no_stream_id'
                WHEN NOT bool_or(is_last) THEN 'unfinished'
                ELSE 'complete' END AS outcome
    FROM responses GROUP BY user_id, snapshot_date, attempt
),
kept_attempts AS (
    SELECT user_id, snapshot_date, min(attempt) AS attempt
    FROM judged WHERE outcome = 'complete' GROUP BY ALL
),
fetched AS (
    SELECT snapshot_date, user_id, page_no, item_no, fetched_at,
           {integer(json_field("id"))} AS id,
           {integer(json_field("stream_id"))} AS stream_id,
           {json_field("user_name")} AS user_name,
           {json_field("title")} AS title,
           {timestamp(json_field("created_at"))} AS created_at,
           {integer(json_field("view_count"))} AS view_count,
           {json_field("type")} AS type,
           {json_field("duration")} AS duration
    FROM page_items JOIN kept_attempts USING (user_id, snapshot_date, attempt)
)"""

_LATEST_RESPONSE_WINDOW = (
    "PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, item_no DESC"
)

LOOKUPS = f"""{_build_page_ctes("lookup_pages")},
user_items AS (
    SELECT request_id, fetched_at, item_no,
           {integer(json_field("id"))} AS id,
           {json_field("login")} AS login,
           {json_field("display_name")} AS display_name,
           {json_field("broadcaster_type")} AS broadcaster_type,
           {json_field("description")} AS description,
           {timestamp(json_field("created_at"))} AS created_at
    FROM page_items WHERE endpoint = 'users' AND id IS NOT NULL
),
channel_items AS (
    SELECT request_id, fetched_at, item_no,
           {integer(json_field("broadcaster_id"))} AS id,
           {json_field("broadcaster_login")} AS login,
           {json_field("broadcaster_name")} AS broadcaster_name,
           {json_list_field("tags")} AS tags
    FROM page_items WHERE endpoint = 'channels' AND id IS NOT NULL
),
last_users AS (SELECT * FROM user_items QUALIFY row_number() OVER ({_LATEST_RESPONSE_WINDOW}) = 1),
last_channels AS (SELECT * FROM channel_items QUALIFY row_number() OVER ({_LATEST_RESPONSE_WINDOW}) = 1)"""


def endings(latest_poll_sql: str) -> str:
    """Build a CTE of `presence` rows followed by five missed polls as of `latest_poll_sql`."""
    return f"""
endings AS (
    SELECT id, poll_seq AS last_poll, user_id, title, viewer_count, started_at,
           date_trunc('second', polled_at) AS _custom_ended_at, CAST(polled_at AS DATE) AS end_day
    FROM presence p
    WHERE poll_seq + 5 <= ({latest_poll_sql}) AND NOT EXISTS (
        SELECT 1 FROM presence q
        WHERE q.id = p.id AND q.poll_seq BETWEEN p.poll_seq + 1 AND p.poll_seq + 5)
)"""
