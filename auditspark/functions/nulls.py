"""Missing-value tokens.

CSV exports of audit events write "no value" as text such as ``None`` or
``N/A``. The reader turns a value that equals one of these tokens exactly into
a real null; anything else (``' None'``, ``'none'``) is kept as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditspark.constants import NA_TOKENS


def null_if_token(col: Column | str, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """The value, or null when it equals one of ``tokens`` exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_error(col: Column | str = "errorCode", tokens: Sequence[str] = NA_TOKENS) -> Column:
    """True when the error code is present and is not a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~c.isin(*tokens), F.lit(False))


def normalize_null_tokens(df: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Replace token values by null in every string column; other columns pass through."""
    return df.select(
        *[
            null_if_token(f.name, tokens).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
