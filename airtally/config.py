"""Study configuration. Operators take these settings as arguments and default to these values."""

from dataclasses import dataclass

# Stream selection criteria: the platform's tag id, the tag text and the language.
TAG_ID = "52d7e4cc-633d-46f5-818c-bb59102d9549"
TAG_WORD = "VTUBER"
LANGUAGE = "fr"

# Directory names for the day files. Streams selected by tag id alone are not comparable with those
# selected by id or word, so each selection rule has its own cohort.
OLD_COHORT = "tagIds"
NEW_COHORT = "tagIds_tags"
COHORTS = (OLD_COHORT, NEW_COHORT)
VIDEO_FOLDER = "videos"

# The live stream listing changes during pagination, so a stream only counts as ended once it is
# absent from this many consecutive polls.
MISS_LIMIT = 5

# Pages arrive up to three hours late, which is this many polls at a two-minute polling interval.
MAX_LATE_POLLS = 90

# Number of polls between collector status reports.
STATUS_INTERVAL_POLLS = 30

# Polling can miss a broadcast this short, so its archive cannot be classified as tagged or not.
MIN_DURATION_S = 900

# Maximum number of ids the platform accepts per lookup request.
LOOKUP_BATCH_SIZE = 100


@dataclass(frozen=True)
class Rules:
    """Collector settings for stream selection, end detection, status reports and target cohort."""

    tag_id: str = TAG_ID
    word: str = TAG_WORD
    language: str = LANGUAGE
    miss_limit: int = MISS_LIMIT
    status_every: int = STATUS_INTERVAL_POLLS
    cohort: str = NEW_COHORT

    def __post_init__(self) -> None:
        if self.miss_limit < 1 or self.status_every < 1:
            raise ValueError("miss_limit and status_every must be at least 1")
