"""Readers for landed topics and writers for job outputs."""

from retailflow.sources.topics import read_topic, stream_topic, topic_location
from retailflow.sources.sinks import (append_batches, read_appended, read_upserts,
                                      upsert_batches, write_table)

__all__ = ["read_topic", "stream_topic", "topic_location", "append_batches",
           "read_appended", "read_upserts", "upsert_batches", "write_table"]
