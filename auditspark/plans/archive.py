"""Jobs over the raw log archive: flatten to events, quarantine, request parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.sources import archive as arc
from auditspark.sources.sinks import new_run_dir, write_and_read, write_parquet
from auditspark.sources.tables import read_table


def archive_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every archived record into the flat event table; quarantine unreadable files.

    Both tables are written in one run folder; the flat events written are returned.
    """
    parsed = arc.with_records(read_table(spark, data_dir, "log_batches"))
    run = new_run_dir(spark, "archive_events")
    write_parquet(arc.quarantined(parsed), f"{run}/quarantine")
    return write_and_read(spark, arc.flatten_records(arc.archive_records(parsed)), f"{run}/events").select(*arc.FLAT_COLUMNS)


def quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose body is not a readable record batch."""
    return arc.quarantined_files(read_table(spark, data_dir, "log_batches"))


def request_parameter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (key, value) row per top-level request parameter of each archived record."""
    return arc.request_parameter_pairs(read_table(spark, data_dir, "log_batches"))


def quarantine_refetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, the damaged files with their accounts and regions, for fetching them again."""
    return arc.refetch_report(read_table(spark, data_dir, "log_batches"))


_READABLE = """
b AS (SELECT file_key, delivered_at, body FROM log_batches
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.Records') = 'ARRAY' END, false)),
r AS (SELECT file_key, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS rec FROM b)
"""

ARCHIVE_TO_EVENTS_SQL = "WITH " + _READABLE + """
SELECT file_key,
  rec->>'eventID' AS eventID, rec->>'eventTime' AS eventTime, rec->>'eventName' AS eventName,
  rec->>'eventSource' AS eventSource, rec->>'sourceIPAddress' AS sourceIPAddress, rec->>'userAgent' AS userAgent,
  rec->>'awsRegion' AS awsRegion, rec->>'eventType' AS eventType, rec->>'errorCode' AS errorCode,
  rec->>'errorMessage' AS errorMessage, rec->'userIdentity'->>'type' AS userIdentitytype,
  rec->'userIdentity'->>'accountId' AS userIdentityaccountId, rec->'userIdentity'->>'principalId' AS userIdentityprincipalId,
  rec->'userIdentity'->>'arn' AS userIdentityarn, rec->'userIdentity'->>'accessKeyId' AS userIdentityaccessKeyId,
  rec->'userIdentity'->>'userName' AS userIdentityuserName,
  rec->'requestParameters'->>'instanceType' AS requestParametersinstanceType
FROM r
"""

QUARANTINED_FILES_SQL = """
SELECT file_key, delivered_at, CAST(length(body) AS BIGINT) AS body_chars FROM log_batches
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.Records') = 'ARRAY' END, false)
"""

REQUEST_PARAMETER_PAIRS_SQL = "WITH " + _READABLE + """,
p AS (SELECT file_key, rec->>'eventID' AS eventID, rec->'requestParameters' AS rp FROM r
  WHERE json_type(rec->'requestParameters') = 'OBJECT'),
k AS (SELECT file_key, eventID, rp, unnest(json_keys(rp)) AS param_key FROM p)
SELECT file_key, eventID, param_key,
  CASE json_type(rp, '$."' || param_key || '"') WHEN 'NULL' THEN NULL
    WHEN 'VARCHAR' THEN json_extract_string(rp, '$."' || param_key || '"')
    ELSE CAST(json_extract(rp, '$."' || param_key || '"') AS VARCHAR) END AS param_value
FROM k
"""

QUARANTINE_REFETCH_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(make_timestamp(epoch_us(delivered_at)) AS DATE) AS delivery_day, file_key
  FROM ({QUARANTINED_FILES_SQL}))
SELECT delivery_day, count(*) AS files,
  coalesce(list_sort(list(DISTINCT split_part(file_key, '/', 2)) FILTER (WHERE split_part(file_key, '/', 2) != '')), []) AS accounts,
  coalesce(list_sort(list(DISTINCT split_part(file_key, '/', 4)) FILTER (WHERE split_part(file_key, '/', 4) != '')), []) AS regions,
  list_sort(list(file_key)) AS file_keys
FROM d GROUP BY 1
"""
