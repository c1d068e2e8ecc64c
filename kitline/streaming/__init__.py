"""Structured Streaming jobs that incrementally update stored tables from feeds.

Each job has two entry points. ``follow_*`` takes a streaming DataFrame and returns a writer; the caller sets
the trigger and starts it. ``stream_*`` backfills the job from a source's historical data and returns the result.

Rows can arrive weeks late and must not be dropped, so no watermarks are used. State bounded by the number of
calendar periods is kept in Spark's state store; state that grows with data volume is kept in the stored tables.
"""
