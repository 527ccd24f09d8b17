"""Service assignment of an event from its source host and action name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditspark.constants import VPC_KEYWORDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_host(col: Column | str = "eventSource") -> Column:
    """Lower-cased source host without surrounding spaces (null stays null)."""
    return F.lower(F.trim(_col(col)))


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def service_category(
    source: Column | str = "eventSource",
    name: Column | str = "eventName",
    keywords: Sequence[str] = VPC_KEYWORDS,
    ec2_as_vpc: bool = False,
) -> Column:
    """iam, s3, vpc, ec2_other, cloudtrail or other; the first rule that holds wins.

    The host test is a substring test on the lower-cased source, so case and
    surrounding spaces do not matter. A call from the network host is vpc only
    when its lower-cased name holds one of ``keywords``; otherwise (null name
    included) it is ec2_other. With ``ec2_as_vpc`` the ec2 host is treated
    like the network host, since real network calls arrive from it.
    """
    src = F.lower(_col(source))
    lname = F.lower(_col(name))
    network_host = src.contains("vpc.amazonaws.com")
    if ec2_as_vpc:
        network_host = network_host | src.contains("ec2.amazonaws.com")
    network_call = F.coalesce(_contains_any(lname, keywords), F.lit(False))
    return (
        F.when(src.isNull(), F.lit("other"))
        .when(src.contains("iam.amazonaws.com"), F.lit("iam"))
        .when(src.contains("s3.amazonaws.com"), F.lit("s3"))
        .when(network_host, F.when(network_call, F.lit("vpc")).otherwise(F.lit("ec2_other")))
        .when(src.contains("cloudtrail.amazonaws.com"), F.lit("cloudtrail"))
        .otherwise(F.lit("other"))
    )


def service_prefix(col: Column | str = "eventSource") -> Column:
    """Source host up to its first '.', unchanged otherwise; null stays null."""
    return F.substring_index(_col(col), ".", 1)
