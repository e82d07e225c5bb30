"""Small random tables full of edge cases: ties, nulls, duplicates and malformed text.

All data is synthetic, and the malformed JSON and CSV are intentional.
"""

import json
import random

from airtally.config import COHORTS, TAG_ID
from tests import rows
from tests.rows import DAY, HOUR, NEW_HEADER, OLD_HEADER, timestamp_at

TEXTS = [
    None,
    "",
    " a ",
    "A",
    'dit "zut", puis\\',
    "deux\nlignes",
    "cr\r\nlf\r",
    "é 🌙\t",
    "#x",
]
NAMES = [None, "", "ana", "Ana", "ana ", "éva", "🦊", "ｚ"]
TAGS = [
    "vTuBeR",
    "Vtuber ",
    "MicroVtuber",
    "l'île",
    "a|b",
    "Thé",
    "thé",
    "jeu",
    "art",
    "",
    None,
]
DURATIONS = [None, "", "15m", "15m1s", "900s", "2h", "1h30s", "13h", "0s"]
DURATIONS += ["1h2", "-5m", "5m\n", "1s1m"]
TYPES = ["archive"] * 5 + ["Archive", "highlight", None]
FAILED_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    '{"error":"Too Many Requests"}',
    '{"data":[{"id":"1"',
    '{"data":[],"pagination":{}',
    '{"data":[],"pagination":{}} trailing',
    "{'data':[],'pagination':{}}",
    '{"data":null,"pagination":{}}',
    '{"data":{},"pagination":{}}',
    '{"data":[],"pagination":[]}',
    '{"data":[]}',
]
JSON_INTEGERS = [3, "4", "007", "", None, -1, 2.0, "1e3", " 5", "9" * 20]
JSON_TIMES = [
    "2024-01-08T10:00:00Z",
    "2024-01-09T23:59:59Z",
    "2024-02-30T10:00:00Z",
    "2024-01-08",
    None,
]
CSV_INTEGERS = ["1", "2.0", '"3"', "", "4.5", "-1", "beaucoup"]
CSV_TIMES = [time or "" for time in JSON_TIMES] + ["2024-01-08T10:00:00Z "]
CSV_TEXTS = [
    "",
    '""',
    " a ",
    "fin\\",
    '"a,b"',
    '"dit ""zut"""',
    '"deux\nlignes"',
    '"\\""x"',
]
CSV_LISTS = [
    "",
    "[]",
    "['']",
    "['a']",
    '''"['a,b', ""l'c"", 'd\\xa0', 'e\\\\xa0', '\\U0001f319\\u00e9\\t\\'']"''',
    '''"['a', None]"''',
    '''"['a', 'b"''',
]
VIDEO_HEADERS = [
    "id,stream_id,user_id,title,description,created_at,view_count,type,duration",
    'view_count,"id",created_at,title,duration,surprise',
]


class EdgeCaseTableGenerator:
    """Generates random rows for each input table, using the method named after that table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice
        gaps = self.random.choices([240.4, 900.3, 901, 3 * HOUR], [12, 2, 1, 3], k=70)
        self.poll_times = [sum(gaps[:poll_seq]) for poll_seq in range(70)]

    def build(self, table_name: str) -> list[dict]:
        """Return a table's rows shuffled, with duplicates added if the table allows them."""
        records = getattr(self, table_name)()
        if table_name not in ("polls", "accounts", "channels", "day_file_records"):
            records += self.random.sample(records, len(records) // 6)
        return self.random.sample(records, len(records))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def user(self) -> int:
        return 1 if self.chance(0.35) else self.random.randint(2, 14)

    def tags(self) -> list | None:
        return (
            None
            if self.chance(0.1)
            else self.random.choices(TAGS, k=self.random.randint(0, 12))
        )

    def stream_fields(self) -> dict:
        return {
            "user_id": self.user(),
            "user_login": self.one_of(NAMES[:4]),
            "user_name": self.one_of(NAMES),
            "game_id": self.one_of([None, *range(13), 1, 1, 1, 1]),
            "game_name": self.one_of(NAMES),
            "title": self.one_of(TEXTS),
            "viewer_count": self.one_of([None, 0, 5, 5, 70]),
            "tag_ids": self.one_of([None, [], [None], ["other"], [None, TAG_ID]]),
            "tags": self.tags(),
            "is_mature": self.one_of([None, True, False]),
        }

    def ended_streams(self) -> list[dict]:
        records = {}
        for _ in range(170):
            id = self.random.randint(1, 70)
            cohort = self.one_of([*COHORTS, COHORTS[1]])
            start = self.one_of([0, 2, 2, 3, 5, 6, 7, 22]) * DAY
            start += self.one_of([0, 0.7, 300, DAY - 1])
            duration = self.one_of([None, -50, -0.2, 0, 300, 301.5, HOUR, DAY, 9 * DAY])
            end = None if duration is None else start + duration
            partition_values = {
                "cohort": cohort,
                "file_day": rows.day(self.one_of([2, 3, 7])),
            }
            records[cohort, id, timestamp_at(end)] = rows.ended(
                id, start, end, **partition_values, **self.stream_fields()
            )
        return list(records.values())

    def video_snapshots(self) -> list[dict]:
        records = []
        for id in range(100, 170):
            fields = None
            for snapshot in self.random.sample(
                [1, 2, 3, 4, 8, 9, 12], self.random.randint(1, 6)
            ):
                for offset in self.random.sample(
                    [0, 300, 300.5, HOUR], self.one_of([1, 1, 2])
                ):
                    fields = (
                        fields if fields and self.chance(0.7) else self.video_fields()
                    )
                    fetch_fields = {"fetched_at": timestamp_at(snapshot * DAY + offset)}
                    views = self.one_of([None, 10, 10, 20, 30])
                    records.append(
                        rows.make_video(
                            id, snapshot, view_count=views, **fetch_fields, **fields
                        )
                    )
        return records

    def video_fields(self) -> dict:
        return {
            "stream_id": self.one_of(
                [None, 5, self.random.randint(1, 90), self.random.randint(1, 90)]
            ),
            "user_id": self.user(),
            "user_login": self.one_of(NAMES[:4]),
            "user_name": self.one_of(NAMES),
            "title": self.one_of(TEXTS),
            "created": self.one_of(
                [-0.5, 0, 0.7, DAY, 3 * DAY, 23 * DAY - 1, 23 * DAY]
            ),
            "type": self.one_of(TYPES),
            "duration": self.one_of(DURATIONS + ["3h8m33s"] * 6),
        }

    def polls(self) -> list[dict]:
        return [
            rows.make_poll(poll_seq, time)
            for poll_seq, time in enumerate(self.poll_times[:67])
            if poll_seq != 41
        ]

    def sightings(self) -> list[dict]:
        records = []
        for id in range(1, 15):
            poll_seq = self.random.randint(0, 20)
            fields = self.stream_fields()
            while poll_seq < len(self.poll_times) and self.chance(0.97):
                for page_no in self.random.sample(range(4), self.one_of([1, 1, 1, 2])):
                    fields = fields if self.chance(0.6) else self.stream_fields()
                    polled_at = self.poll_times[poll_seq]
                    landed_at = polled_at + self.one_of([1, 600, 600.5, HOUR])
                    timestamps = {
                        "polled_at": timestamp_at(polled_at),
                        "landed_at": timestamp_at(landed_at),
                        "started_at": timestamp_at(999.9),
                    }
                    records.append(
                        rows.make_sighting(
                            id, poll_seq, page_no, **timestamps, **fields
                        )
                    )
                poll_seq += self.one_of([1] * 10 + [2, 4, 5, 6, 7, 12])
        return records

    def partly(self, item: dict) -> dict | int | None:
        """Return `item` with random fields dropped, or occasionally a non-object value."""
        partial_item = {
            name: value for name, value in item.items() if self.chance(0.93)
        }
        return partial_item if self.chance(0.96) else self.one_of([None, 7])

    def bodies(self, item_factory) -> list[str | None]:
        """Generate the response bodies of one paginated fetch, which may fail or be incomplete."""
        page_count = self.one_of([1, 1, 2, 3])
        return [
            (
                self.one_of(FAILED_BODIES)
                if self.chance(0.12)
                else rows.body(
                    *(
                        self.partly(item_factory())
                        for _ in range(self.random.randint(0, 4))
                    ),
                    last=page_no == page_count - 1 and self.chance(0.9),
                )
            )
            for page_no in range(page_count)
        ]

    def live_item(self) -> dict:
        return self.stream_fields() | {
            "id": self.one_of(
                [str(self.random.randint(1, 25)), self.one_of(JSON_INTEGERS)]
            ),
            "game_id": self.one_of(JSON_INTEGERS),
            "viewer_count": self.one_of(JSON_INTEGERS),
            "started_at": self.one_of(JSON_TIMES),
            "type": self.one_of(["live"] * 9 + ["", "Live"]),
            "language": self.one_of(["fr"] * 9 + ["en"]),
            "tags": self.tags() if self.chance(0.95) else "vtuber",
            "is_mature": self.one_of([None, True, False, True, False, "true"]),
        }

    def stream_pages(self) -> list[dict]:
        fetches = [("a", 1), ("a", 2), ("b", 1)]
        return [
            rows.make_stream_page(poll_seq, body, page_no, attempt, key)
            for poll_seq in range(345, 385)
            for key, attempt in self.random.sample(fetches, self.one_of([0, 1, 2]))
            for page_no, body in enumerate(self.bodies(self.live_item))
        ]

    def video_item(self) -> dict:
        item = {
            "id": self.one_of([str(self.random.randint(100, 160))] * 9 + [""]),
            "user_id": "99",
            "user_name": self.one_of(NAMES),
            "title": self.one_of(TEXTS),
            "created_at": self.one_of(JSON_TIMES + JSON_TIMES[:2]),
            "view_count": self.one_of(JSON_INTEGERS),
            "type": self.one_of(TYPES),
            "duration": self.one_of(DURATIONS + ["3h8m33s"] * 9),
        }
        return (
            item | {"stream_id": self.one_of([None, "1", 2, "77"])}
            if self.chance(0.8)
            else item
        )

    def video_pages(self) -> list[dict]:
        return [
            rows.make_video_page(
                user_id, body, page_no, attempt, snapshot, ratelimit_remaining=quota
            )
            for user_id in range(1, 17)
            for snapshot in (0, 1)
            for attempt in self.random.sample([1, 2, 4], self.random.randint(0, 3))
            for page_no, body in enumerate(self.bodies(self.video_item))
            for quota in [self.one_of([None, 0, 799])]
        ]

    def account(self, id: int) -> dict:
        text_fields = {
            name: self.one_of(TEXTS) for name in ("display_name", "broadcaster_type")
        }
        description = self.one_of([*TEXTS, "Une VtuberFR", "v-tuber"])
        return {
            "id": id,
            "login": self.one_of(NAMES[:4]),
            "description": description,
            **text_fields,
        }

    def channel(self, id: int) -> dict:
        return {
            "broadcaster_id": id,
            "broadcaster_login": self.one_of(NAMES[:4]),
            "tags": self.tags(),
        }

    def accounts(self) -> list[dict]:
        return [self.account(id) for id in range(2, 30)]

    def channels(self) -> list[dict]:
        return [self.channel(id) for id in range(4, 70)]

    def lookup_pages(self) -> list[dict]:
        records = []
        for request_id in range(24):
            endpoint = self.one_of(["users", "users", "channels", "channels", "clips"])
            id_param = "id" if endpoint == "users" else "broadcaster_id"
            item_factory = self.account if endpoint == "users" else self.channel
            ids = self.random.choices(range(1, 22), k=4)
            query_string = "&".join(
                [*(f"{id_param}={id}" for id in ids), self.one_of(["id=", "id=x", "9"])]
            )
            payload = json.dumps(
                {
                    "data": [
                        self.partly(item_factory(id)) for id in ids if self.chance(0.7)
                    ]
                }
            )
            body = self.one_of(FAILED_BODIES) if self.chance(0.3) else payload
            records.append(rows.make_lookup(request_id, endpoint, query_string, body))
        return records

    def record(self, header: str) -> str:
        cells = {
            "id": self.one_of(
                [str(self.random.randint(1, 90)), self.one_of(CSV_INTEGERS)]
            ),
            "is_mature": self.one_of(["True", "False", "true", ""]),
        }
        value_pools = [
            (
                CSV_INTEGERS + ["55"],
                ["user_id", "game_id", "viewer_count", "stream_id", "view_count"],
            ),
            (CSV_TIMES, ["started_at", "_custom_ended_at", "created_at"]),
            (CSV_TEXTS, ["title", "user_login", "description", "duration", "surprise"]),
            (CSV_LISTS, ["tags", "tag_ids"]),
        ]
        cells |= {
            name: self.one_of(pool) for pool, names in value_pools for name in names
        }
        line = rows.record(header, **cells)
        malformed_lines = [
            header,
            "",
            line[:20],
            line + ",",
            '"' + line,
            line + '"',
            '"1"x' + line,
        ]
        return line if self.chance(0.8) else self.one_of(malformed_lines)

    def day_file_records(self) -> list[dict]:
        layouts = [
            (cohort, header)
            for cohort in COHORTS
            for header in (OLD_HEADER, NEW_HEADER, "id")
        ]
        layouts += [("videos", header) for header in VIDEO_HEADERS] + [
            ("elsewhere", "a,b")
        ]
        records = []
        for file_no, (folder, header) in enumerate(layouts):
            lines = [self.record(header) for _ in range(30)]
            records += rows.make_day_file_rows(folder, f"{file_no}.csv", header, *lines)
            records += rows.make_day_file_rows(
                folder, f"{file_no}.csv.tmp", header, *lines[:3]
            )
            records += rows.make_day_file_rows(
                folder, f"{file_no}-headless.csv", None, *lines[:3]
            )
            records += rows.make_day_file_rows(
                folder, f"{file_no}-torn.csv", '"' + header.strip('"'), *lines[:3]
            )
            records += rows.make_day_file_rows(folder, f"{file_no}-bare.csv", header)
        return records
