"""Structured Streaming jobs over the rating feed."""

from ratecraft.streaming.feed_stream import FeedStreamJob, feed_stream

__all__ = ["FeedStreamJob", "feed_stream"]
