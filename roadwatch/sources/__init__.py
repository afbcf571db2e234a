"""Readers for typed report tables and raw text feeds."""

from roadwatch.sources.tables import feed_files, feed_lines, position_reports, read_table

__all__ = ["feed_files", "feed_lines", "position_reports", "read_table"]
