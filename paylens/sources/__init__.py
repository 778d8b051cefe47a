"""Readers and writers: landing tables, export files, the payments topic and Avro."""
from paylens.sources.console import preview
from paylens.sources.export_files import read_export_files
from paylens.sources.tables import read_lines, read_messages, read_payments
from paylens.sources.topic import read_topic, read_topic_files, write_topic, write_topic_files

__all__ = [
    "read_export_files",
    "read_lines",
    "read_messages",
    "preview",
    "read_payments",
    "read_topic",
    "read_topic_files",
    "write_topic",
    "write_topic_files",
]
