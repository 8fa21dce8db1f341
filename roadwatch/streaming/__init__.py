"""Structured Streaming versions of the loads.

Every job writes through ``foreachBatch`` into folders keyed by batch id,
overwriting that batch's folder, so a batch that is re-run after a restart
replaces its own output instead of duplicating it; progress lives in the
query's checkpoint.  Results that change as data arrives (de-duplicated
reports, hourly windows) are kept as a changelog of updated rows per batch
and read back as the latest row per key.
"""
from roadwatch.streaming.reports import report_stream_query
from roadwatch.streaming.windows import hourly_window_query

__all__ = [ "report_stream_query", "hourly_window_query"]
