"""Sources and sinks: topic dumps, service tables and keyed record outputs."""

from streamtally.sources.envelope import ENVELOPE, distinct_records, read_feed
from streamtally.sources.tables import read_click_log, read_count_lookups, read_count_snapshot

__all__ = [
    "ENVELOPE",
    "distinct_records",
    "read_feed",
    "read_click_log",
    "read_count_lookups",
    "read_count_snapshot",
]
