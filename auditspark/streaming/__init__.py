"""Structured Streaming jobs: archive ingest, hourly counts, incremental alerts.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off; the sinks are exactly-once file sinks (or idempotent by
batch id), so a restart neither loses nor repeats rows.
"""
