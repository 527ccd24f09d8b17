"""Standard scaling of account features per service.

Statistics are the mean and the population standard deviation (divide by n),
with a unit divisor for a flat feature. They are computed as one grouped
aggregate per service (partial-aggregated, one small row per service) and
unpivoted afterwards, so account rows are never multiplied by the feature
count. Applying them is a broadcast join of that small statistics table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard_scaler(features: DataFrame, columns: Sequence[str], key: str = "service", prefix_names: bool = False) -> DataFrame:
    """Rows (service, feature, position, mean, scale) for ``columns`` of the long feature table.

    ``prefix_names`` stores feature names as ``<service>_<column>``, the
    layout of saved scalers.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    wide = features.groupBy(key).agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        name = F.concat(F.col(key), F.lit("_" + c)) if prefix_names else F.lit(c)
        sd = F.col(f"s{i}")
        entries.append(
            F.struct(
                name.alias("feature"),
                F.lit(i).alias("position"),
                F.col(f"m{i}").alias("mean"),
                F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale"),
            )
        )
    return wide.select(F.col(key).alias("service"), F.explode(F.array(*entries)).alias("e")).select(
        "service", "e.feature", "e.position", "e.mean", "e.scale"
    )


def load_scaler(stats: DataFrame, max_rows: int = 10_000) -> dict[str, list[tuple[str, float, float]]]:
    """Collect saved statistics: service -> [(feature, mean, scale)] in position order.

    A scaler has one row per (service, feature); more than ``max_rows`` rows
    means the table is not a scaler, and loading stops.
    """
    rows = stats.select("service", "feature", "position", "mean", "scale").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"scaler table has more than {max_rows} rows")
    out: dict[str, list[tuple[int, str, float, float]]] = {}
    for r in rows:
        out.setdefault(r["service"], []).append((r["position"], r["feature"], r["mean"], r["scale"]))
    return {s: [(f, m, sc) for _, f, m, sc in sorted(v)] for s, v in out.items()}


def scaled_vector_column(scaler: dict[str, list[tuple[str, float, float]]], source_name, service_col: str = "service") -> Column:
    """``array<double>`` of (value − mean) ÷ scale in the scaler's order, by the row's service.

    ``source_name(service, feature)`` names the row's column holding the raw
    value of a saved feature. The vector is a plain expression (no join, no
    shuffle); rows of a service without a scaler get null.
    """
    expr = F.lit(None).cast("array<double>")
    for service, feats in scaler.items():
        vec = F.array(*[((F.col(source_name(service, f)).cast("double") - F.lit(m)) / F.lit(sc)) for f, m, sc in feats])
        expr = F.when(F.col(service_col) == service, vec).otherwise(expr)
    return expr
