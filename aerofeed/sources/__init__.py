"""Readers for the three inputs: landed feed snapshots, topic messages and the document index."""

from aerofeed.sources.index import read_index
from aerofeed.sources.topic import read_topic, read_topic_range

__all__ = ["read_index", "read_topic", "read_topic_range"]
