"""Sources and sinks: landed tables, topics, collections, HTTP and files."""

from marketlane.sources.collections import document_append, read_collection
from marketlane.sources.tables import read_table
from marketlane.sources.topics import topic_scan, topic_stream, topic_write

__all__ = [
    "document_append",
    "read_collection",
    "read_table",
    "topic_scan",
    "topic_stream",
    "topic_write",
]
