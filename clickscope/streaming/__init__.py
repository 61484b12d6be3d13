"""Restartable Structured Streaming jobs over a click log that arrives as files."""

from clickscope.streaming.clicks import (
    click_stream,
    feature_upsert_stream,
    ingest_stream,
    latest_rows,
    title_count_stream,
    user_session_stream,
    user_watchtime_stream,
)

__all__ = [
    "click_stream",
    "feature_upsert_stream",
    "ingest_stream",
    "latest_rows",
    "title_count_stream",
    "user_session_stream",
    "user_watchtime_stream",
]
