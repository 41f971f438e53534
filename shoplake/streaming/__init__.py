"""Structured Streaming jobs: raw ingestion with quarantine, order-facts upserts and live reports.

Streams read the raw extracts as file sources in arrival order and run with
an ``availableNow`` trigger, so a job processes whatever has arrived and
stops; its checkpoint lets the next run continue where this one ended.
"""
