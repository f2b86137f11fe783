"""Reports on feed messages received by producer sessions."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed
from tickloom.sources.datasets import FEED_MESSAGES, FEED_SESSIONS, repartition_to_cores


def filter_subscribed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames received on channels that their session subscribed to."""
    frames = repartition_to_cores(FEED_MESSAGES.load(spark, data_dir))
    return feed.subscribed_frames(frames, FEED_SESSIONS.load(spark, data_dir))


def feed_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forwarded and discarded frames per session, and flag authentication failures."""
    return feed.session_summary(
        FEED_MESSAGES.load(spark, data_dir), FEED_SESSIONS.load(spark, data_dir)
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covered and redundant (overlapping) subscription time per channel and day."""
    return feed.channel_coverage(FEED_SESSIONS.load(spark, data_dir))
