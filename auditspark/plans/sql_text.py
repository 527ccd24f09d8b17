"""SQL text shared by the reference SQL of the queries.

Each query module keeps a ``<NAME>_SQL`` constant: the same result written as
plain SQL over the input tables (registered as views under their table names)
in DuckDB's dialect. The tests run it and compare it with the Spark plan. These
fragments keep the common rules (missing-value tokens, ISO time parsing, UTC
calendar fields, service assignment, first-arrival dedup) written once.
"""

from __future__ import annotations

from auditspark.constants import NA_TOKENS, SHORT_NA_TOKENS, VPC_KEYWORDS


def sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


NA_LIST = sql_list(NA_TOKENS)
SHORT_NA_LIST = sql_list(SHORT_NA_TOKENS)

ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def ts(col: str = "eventTime") -> str:
    """Parsed instant (TIMESTAMPTZ) of ISO text, null otherwise."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{ISO_RE}') THEN try_cast("
        f"CASE WHEN regexp_matches({col}, '{ZONE_RE}') THEN {col} ELSE {col} || 'Z' END"
        f" AS TIMESTAMPTZ) END)"
    )


def utc(tsz: str) -> str:
    """A TIMESTAMPTZ as a zone-less UTC timestamp."""
    return f"make_timestamp(epoch_us({tsz}))"


def hour(tsz: str) -> str:
    return f"CAST((epoch_us({tsz}) // 3600000000) % 24 AS INTEGER)"


def weekday(tsz: str) -> str:
    return f"CAST(((epoch_us({tsz}) // 86400000000) + 3) % 7 AS INTEGER)"


def is_error(col: str = "errorCode", short: bool = False) -> str:
    lst = SHORT_NA_LIST if short else NA_LIST
    return f"coalesce({col} IS NOT NULL AND {col} NOT IN {lst}, false)"


def service(src: str = "eventSource", name: str = "eventName", keywords=VPC_KEYWORDS, ec2_as_vpc: bool = False) -> str:
    s = f"lower({src})"
    kw = " OR ".join(f"contains(lower({name}), '{k}')" for k in keywords)
    net = f"contains({s}, 'vpc.amazonaws.com')"
    if ec2_as_vpc:
        net = f"({net} OR contains({s}, 'ec2.amazonaws.com'))"
    return (
        f"(CASE WHEN {src} IS NULL THEN 'other' "
        f"WHEN contains({s}, 'iam.amazonaws.com') THEN 'iam' "
        f"WHEN contains({s}, 's3.amazonaws.com') THEN 's3' "
        f"WHEN {net} THEN (CASE WHEN coalesce({kw}, false) THEN 'vpc' ELSE 'ec2_other' END) "
        f"WHEN contains({s}, 'cloudtrail.amazonaws.com') THEN 'cloudtrail' ELSE 'other' END)"
    )


# Events after first-arrival dedup (null eventIDs form one group).
DEDUP_CTE = (
    "dedup AS (SELECT * FROM trail_events "
    "QUALIFY row_number() OVER (PARTITION BY eventID ORDER BY ingest_seq) = 1)"
)


def contains_any(name: str, words) -> str:
    return "coalesce(" + " OR ".join(f"contains(lower({name}), '{w.lower()}')" for w in words) + ", false)"
