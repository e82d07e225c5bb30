"""Build the broadcaster profile table from raw lookup responses."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.imports import load_lookups
from airtally.operators.curation import distinct_broadcasters
from airtally.operators.profiles import build_profiles
from airtally.sources import lookup_pages
from airtally.sources.inputs import read_table
from airtally.sources.tables import profile_table


def rebuild_profiles(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the profiles of all recorded broadcasters from each endpoint's latest response."""
    responses = load_lookups(spark, data_dir, output_dir)
    broadcaster_ids = distinct_broadcasters(
        read_table(spark, data_dir, "ended_streams")
    ).toDF("id")
    profiles = build_profiles(
        lookup_pages.get_latest_accounts(responses),
        lookup_pages.get_latest_channels(responses),
    )
    table = profile_table(spark, output_dir)
    table.overwrite(profiles.join(broadcaster_ids, "id", "left_semi"))
    return table.read()
