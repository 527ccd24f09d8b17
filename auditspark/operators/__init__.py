"""DataFrame -> DataFrame operators of the audit-log pipeline."""
