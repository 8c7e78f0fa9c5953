"""Lookup joins for DataFrames with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, octet_length, struct, to_json

from flowgauge.session import materialize

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``lookup_df`` (one narrow row per key) to ``df`` without shuffling a hot key into one task.

    The lookup is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise, only its
    rows for the ``hot_keys`` most frequent keys are broadcast; every other key accounts for less than
    ``1 / hot_keys`` of ``df`` and is safe to shuffle. ``how`` must be ``inner`` or any left join type.
    """
    keys = list(keys)
    lookup_df = materialize(lookup_df)
    estimated_bytes = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    if (estimated_bytes or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), keys, how)

    top_key_counts = (
        df.groupBy(*keys).count().orderBy(desc("count"), *keys).limit(hot_keys)
    )
    hot_keys_df = broadcast(materialize(top_key_counts.select(*keys)))
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, keys, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, keys, "left_semi").join(
        hot_lookup_df, keys, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys, how)
    )
