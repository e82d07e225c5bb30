"""Declared schemas. Nothing in the library infers a schema from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """The fields of `bases`, followed by `columns`."""
    fields = [field for base in bases for field in base.fields]
    return StructType(
        fields + [StructField(name, kind) for name, kind in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """The named fields of `schema`, each once, in the order given."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


# When a stream was last seen, which is all that polling can tell about its end.
ENDED_AT = "_custom_ended_at"

STREAM = struct(
    id=LONG,
    user_id=LONG,
    user_login=STRING,
    user_name=STRING,
    game_id=LONG,
    game_name=STRING,
    type=STRING,
    title=STRING,
    viewer_count=LONG,
    started_at=TIMESTAMP,
    language=STRING,
    thumbnail_url=STRING,
    tag_ids=STRING_ARRAY,
    tags=STRING_ARRAY,
    is_mature=BOOLEAN,
)
ENDED_STREAM = struct(STREAM, _custom_ended_at=TIMESTAMP)

VIDEO = struct(
    id=LONG,
    stream_id=LONG,
    user_id=LONG,
    user_login=STRING,
    user_name=STRING,
    title=STRING,
    created_at=TIMESTAMP,
    view_count=LONG,
    type=STRING,
    duration=STRING,
)
# Raw responses and day files say more about a video, and a snapshot table may keep that too.
VIDEO_DETAILS = struct(
    description=STRING,
    url=STRING,
    language=STRING,
    viewable=STRING,
    muted_segments=STRING,
)
FULL_VIDEO = struct(VIDEO, VIDEO_DETAILS)

ACCOUNT = struct(
    id=LONG,
    login=STRING,
    display_name=STRING,
    broadcaster_type=STRING,
    description=STRING,
    created_at=TIMESTAMP,
)
CHANNEL = struct(
    broadcaster_id=LONG,
    broadcaster_login=STRING,
    broadcaster_name=STRING,
    tags=STRING_ARRAY,
)
PROFILE = struct(ACCOUNT, _channel_tags=STRING_ARRAY, side=STRING)

_RESPONSE = struct(fetched_at=TIMESTAMP, ratelimit_remaining=INT, body=STRING)
_PAGE = struct(struct(attempt=INT, page_no=INT), _RESPONSE)

INPUT_TABLES = {
    "ended_streams": struct(ENDED_STREAM, cohort=STRING, file_day=DATE),
    "day_file_records": struct(
        file_name=STRING, folder=STRING, record_no=LONG, csv_text=STRING
    ),
    "polls": struct(poll_seq=LONG, polled_at=TIMESTAMP),
    "sightings": struct(
        STREAM, poll_seq=LONG, page_no=INT, polled_at=TIMESTAMP, landed_at=TIMESTAMP
    ),
    "stream_pages": struct(struct(poll_seq=LONG, request_key=STRING), _PAGE),
    "video_snapshots": struct(VIDEO, snapshot_date=DATE, fetched_at=TIMESTAMP),
    "video_pages": struct(struct(user_id=LONG, snapshot_date=DATE), _PAGE),
    "accounts": ACCOUNT,
    "channels": CHANNEL,
    "lookup_pages": struct(
        struct(request_id=LONG, endpoint=STRING, request_key=STRING), _RESPONSE
    ),
}
