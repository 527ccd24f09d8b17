"""Readers and writers of audit-log data."""
