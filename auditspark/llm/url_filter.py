"""Allow or block web pages by URL rules and, where no rule fits, by the host's reputation.

Reputation comes from labelled page outcomes. A host's share of bad pages is
shrunk towards that of its registered domain, that one towards its suffix, and
that towards the share over all pages; how strongly is fitted at each level. A
page is blocked if a lower bound of its host's share exceeds a threshold, so
hosts with few pages are blocked only where their domain is known as bad. A host
without labelled pages is judged by its domain, else by its suffix, else by all pages.

Defined results: a null URL, or one without ``://``, has an empty host and path
and is judged by the reputation of the empty host; without any labelled page,
all are allowed; repeated rows count each; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.shrinkage import lower_bound, posterior_mean, prior_weight
from auditspark.llm.workspace import Workspace

# Country domains sell names below these labels, as in co.uk, so the label belongs to the suffix.
SUFFIX = r"(?:(?:^|(?<=\.))(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}|[^.]*)$"
LEVELS = ("host", "domain", "suffix", "all")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does.

    A rule is (``host/path``, verdict). It fits its host and all subdomains if
    the path starts with its own. Rules become one expression, so their number
    should stay in the hundreds.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        text, verdict = F.when(fits, rule).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def with_levels(hosts: DataFrame) -> DataFrame:
    """Adds what a ``host`` belongs to: its registered ``domain``, its ``suffix``, and ``all``, which is empty."""
    return hosts.withColumns(
        {
            "domain": F.regexp_extract("host", rf"([^.]+\.)?{SUFFIX}", 0),
            "suffix": F.regexp_extract("host", SUFFIX, 0),
            "all": F.lit(""),
        }
    )


def host_reputation(outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """(level, name, n, bad_share, bad_bound) for each host, domain and suffix of ``outcomes`` (host, bad), and for all.

    ``bad_bound`` is the lower bound of the share of bad pages; of a domain, a
    suffix or all, it is that of a new host there.
    """
    space = Workspace(outcomes.sparkSession, "reputation")
    counted = outcomes.groupBy("host").agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("bad").alias("n"))
    hosts = space.save(with_levels(counted.where("n > 0")), "hosts")
    sums = (F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    known = hosts.groupBy("all").agg(*sums).withColumn("bad_share", F.col("bad") / F.col("n"))
    levels, weight = [known.withColumnRenamed("all", "name")], 1.0
    for above, level in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        rates = hosts.groupBy(level, above).agg(*sums).join(known.select(above, F.col("bad_share").alias("prior")), above)
        rates = space.save(rates, f"{level}-rates")
        weight = prior_weight(rates, "bad", "n", "prior").first()[0]
        share = posterior_mean(F.col("bad"), F.col("n"), F.col("prior"), F.lit(weight))
        known = rates.withColumn("bad_share", share)
        levels.append(known.withColumnRenamed(level, "name"))
    found = None
    for level, rates in zip(reversed(LEVELS), levels):
        seen = F.col("n") if level == "host" else F.lit(0)
        bound = lower_bound(F.col("bad_share"), seen, F.lit(weight), deviations)
        rows = rates.select(F.lit(level).alias("level"), "name", "n", "bad_share", bound.alias("bad_bound"))
        found = rows if found is None else found.unionByName(rows)
    return found


def filter_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and the ``bad_share`` of its host or of what that belongs to."""
    parts = pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    hosts = with_levels(parts.select("host").distinct())
    for level in LEVELS:
        known = reputation.where(F.col("level") == level)
        hosts = hosts.join(known.select(F.col("name").alias(level), F.struct("bad_share", "bad_bound").alias(f"by_{level}")), level, "left")
    judged = hosts.select("host", F.coalesce(*(f"by_{level}" for level in LEVELS)).alias("known"))
    by_host = F.when(F.col("known.bad_bound") > threshold, "block").otherwise("allow")
    return parts.join(judged, "host", "left").select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(says, by_host).alias("verdict"), F.col("known.bad_share").alias("bad_share")
    )


def page_outcomes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Label pages by their content: ``bad`` if symbols outnumber a tenth of the words, or under 20 words are left.

    Returns (host, bad), for use where no labels from people or another model are at hand.
    """
    text = F.regexp_replace(F.coalesce(html_col, F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    parts = pages.select(url_host(F.col(url_col)).alias("host"), text.alias("text"))
    words = F.size(F.split(F.trim("text"), r"\s+"))
    symbols = F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))
    return parts.select("host", ((words < 20) | (symbols * 10 > words)).alias("bad"))
