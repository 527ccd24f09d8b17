"""Jobs that follow an account's calls in order: attack sequences and periods without logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditspark.constants import LOGGING_OFF, LOGGING_ON
from auditspark.operators.sequences import account_timeline, logging_gaps, match_sequences
from auditspark.plans import sql_text as q
from auditspark.sources.tables import trail_events


def attack_sequence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how far its calls follow each known attack sequence within 45 minutes."""
    return match_sequences(account_timeline(trail_events(spark, data_dir)))


def logging_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which accounts had switched their audit logging off, with their calls meanwhile."""
    return logging_gaps(account_timeline(trail_events(spark, data_dir)))


LOGGING_BLACKOUTS_SQL = f"""
WITH {q.DEDUP_CTE},
t AS (SELECT userIdentityaccountId AS account_id, ingest_seq, {q.utc(q.ts())} AS ts, eventName, {q.is_error()} AS failed, sourceIPAddress
  FROM dedup WHERE userIdentityaccountId IS NOT NULL AND {q.ts()} IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, ingest_seq) AS place,
  CASE WHEN failed THEN NULL WHEN eventName IN {q.sql_list(LOGGING_OFF)} THEN 1 WHEN eventName IN {q.sql_list(LOGGING_ON)} THEN 0 END AS switch FROM t),
s AS (SELECT *, coalesce(lag(switch) OVER (PARTITION BY account_id ORDER BY place), 0) AS was FROM n WHERE switch IS NOT NULL),
g AS (SELECT *, lead(place) OVER w AS closed, lead(ts) OVER w AS ended_at FROM s WHERE switch != was WINDOW w AS (PARTITION BY account_id ORDER BY place))
SELECT g.account_id, g.ingest_seq AS opened_seq, g.ts AS started_at, g.ended_at, count(n.place) AS events,
  count(*) FILTER (WHERE n.failed) AS failed_events, count(DISTINCT n.sourceIPAddress) AS source_ips
FROM g LEFT JOIN n ON n.account_id = g.account_id AND n.place > g.place AND (g.closed IS NULL OR n.place < g.closed)
WHERE g.switch = 1 GROUP BY ALL
"""
