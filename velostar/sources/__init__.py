"""Sources and sinks: landed feed tables, raw JSON documents and landing writes."""

from velostar.sources.feeds import (
    read_feed,
    scan_communes_feed,
    scan_locations_feed,
    scan_nantes_feed,
    scan_paris_feed,
)

__all__ = [
    "read_feed",
    "scan_communes_feed",
    "scan_locations_feed",
    "scan_nantes_feed",
    "scan_paris_feed",
]
