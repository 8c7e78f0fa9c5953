"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional copy count for each of its documents. Rounding these independently
would add sampling error to the total. Instead, each pivotal step pairs two undecided documents and
transfers probability mass (in words) between them, in a random direction that preserves both expectations,
until one is selected or rejected. The other carries the residual mass into the next step. Sampling runs in
small groups, and each group's undecided document moves up a reduction tree, so no task processes a whole
source. Only native Spark expressions are used, and random draws are derived from hashes, so results are
deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from flowgauge.llm.columns import let, row_key, unique_column_name, word_count
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.ordering import with_cumulative_weight
from flowgauge.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

MAX_COPIES = 3
FAN_IN = 256


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, and none may be negative or infinite.")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        weight = try_element_at(map_from_arrays(names, weight_array), "source")
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked_df = with_cumulative_weight(
        sources.withColumn("corpus", lit(0)),
        ["corpus"],
        [asc_nulls_last("source.name")],
    )
    return ranked_df.select(
        *sources.columns,
        weight_array[(col("before") % len(values)).cast("int")].alias("weight"),
    )


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add per-source word targets by water-filling, redistributing the excess from capped sources by weight."""
    capacity = col("source_size") * max_copies
    weight = col("weight")
    fill_level = 0.0
    while True:
        is_capped = capacity <= weight * fill_level
        # Sum as decimal so the result doesn't depend on row order.
        sum_cols = (
            "source_size",
            when(is_capped, capacity).otherwise(0),
            when(~is_capped, weight.cast("decimal(38,15)")),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        next_level = (
            (fraction * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else fill_level
        )
        if next_level <= fill_level:
            return sources.withColumn("target", least(weight * fill_level, capacity))
        fill_level = next_level


def _pivotal_step(state: Column, candidate: Column, random_draw: Column) -> Column:
    """Resolve either the pivot (``holder``) or the candidate, appending its key to ``chosen`` if it is selected."""
    pivot = state["holder"]
    total_mass = pivot["mass"] + candidate["mass"]
    gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
    loss = least(candidate["size"] - candidate["mass"], pivot["mass"])

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        selected_state = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("holder"),
            array_append(state["chosen"], recipient["key"]).alias("chosen"),
        )
        rejected_state = struct(
            recipient.withField("mass", total_mass).alias("holder"),
            state["chosen"].alias("chosen"),
        )
        return when(total_mass >= recipient["size"], selected_state).otherwise(
            rejected_state
        )

    pivot_gains_mass = random_draw * (gain + loss) < loss
    return let(
        when(pivot_gains_mass, array(pivot, candidate)).otherwise(
            array(candidate, pivot)
        ),
        transfer_mass,
    )


def _pivotal_sample(members: Column, state_type: str, seed: Column) -> Column:
    """Run sequential pivotal sampling over ``members``, hashing each candidate's key for its random draw."""

    def draw_uniform(member: Column) -> Column:
        return (
            shiftrightunsigned(xxhash64(member["key"], seed, lit("coin")), 11) / 2.0**53
        )

    initial_state = struct(members[0], array()).cast(state_type)
    candidates = F.slice(members, 2, size(members))
    return aggregate(
        candidates,
        initial_state,
        lambda state, member: _pivotal_step(state, member, draw_uniform(member)),
    )


def _sample_extra_copies(undecided_df: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return the keys sampled for one extra copy. ``width`` bounds the number of undecided documents per source."""
    key_type = undecided_df.schema["key"].dataType.simpleString()
    selected_dfs = []
    state_type = f"STRUCT<holder: STRUCT<size: LONG, key: {key_type}, mass: DOUBLE>, chosen: ARRAY<{key_type}>>"
    for level in count():
        level_seed = lit(f"{seed}:{level}")
        level_df = undecided_df.withColumn("width", ceil(col("width") / fan_in))
        groups = level_df.groupBy(
            "source", "width", pmod(xxhash64("key", level_seed), "width")
        )
        # Pair the largest documents first, since only they can offset each other's rounding error.
        members_df = groups.agg(
            sort_array(collect_list(struct("size", "key", "mass")), asc=False).alias(
                "members"
            )
        )
        outcome = _pivotal_sample(col("members"), state_type, level_seed).alias(
            "outcome"
        )
        sampled_df = materialize(members_df.select("source", "width", outcome))

        pivots_df = sampled_df.select("source", "width", "outcome.holder.*")
        selected_dfs.append(sampled_df.select(explode("outcome.chosen").alias("key")))
        selected_dfs.append(
            pivots_df.filter("width = 1 AND 2 * mass >= size").select("key")
        )
        undecided_df = pivots_df.filter("width > 1")
        if undecided_df.isEmpty():
            return reduce(DataFrame.unionByName, selected_dfs)


def _compute_copy_counts(
    units: DataFrame,
    weights: Weights,
    fraction: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fraction < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "Mixing needs a share of 0 or more, at least 1 copy and a fan-in of at least 2."
        )
    units = materialize(
        units.groupBy("key", "source", "size").agg(F.count("*").alias("repeats"))
    )
    unit_words = col("size") * col("repeats")
    sizes_df = materialize(
        units.groupBy("source").agg(
            F.sum(unit_words).alias("source_size"), F.count("*").alias("width")
        )
    )
    targets_df = _with_targets(
        materialize(_with_weights(sizes_df, weights)), fraction, max_copies
    )

    rate = when(col("size") > 0, try_divide("target", "source_size")).otherwise(0.0)
    rates_df = skew_aware_join(units, targets_df, ["source"]).withColumns(
        {"whole": floor(rate), "fraction": rate - floor(rate)}
    )
    undecided_df = rates_df.filter("fraction > 0").select(
        "source",
        "width",
        unit_words.alias("size"),
        "key",
        (unit_words * col("fraction")).alias("mass"),
    )
    extra_copies_df = _sample_extra_copies(undecided_df, seed, fan_in).withColumn(
        "extra", lit(1)
    )
    return rates_df.join(extra_copies_df, "key", "left").withColumn(
        "copies", expr("int(whole + coalesce(extra, 0))")
    )


def _build_sampling_units(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Select each row's key, source and word count. The source is wrapped in a struct for null-safe joins."""
    return docs.select(
        row_key(id_col, source_col, text_col).alias("key"),
        struct(col(source_col).cast("string").alias("name")).alias("source"),
        word_count(text_col).alias("size"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 42,
    fan_in: int = FAN_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute each row's integer copy count for a mix of ``fraction`` times the corpus word count.

    ``weights`` maps sources to weights (zero if missing), or is a sequence assigned round-robin to the
    sources in code point order, nulls last. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed to the other sources. A source's last undecided document is rounded to
    the nearest copy count, so the source deviates from its target by at most half that document's size.

    Each output row has ``doc_id``, the word counts ``size``, ``source_size``, ``target`` and ``taken``,
    ``source`` and ``copies``. A null source forms its own group, and a null ID is treated as a regular
    value. Null or empty text gets zero copies. Duplicate rows (same ID, source and text) are sampled as
    one large document and get the same copy count. Other columns are ignored.
    """
    plan_df = _compute_copy_counts(
        _build_sampling_units(docs, id_col, text_col, source_col),
        weights,
        fraction,
        max_copies,
        seed,
        fan_in,
    )
    joined_df = docs.select(row_key(id_col, source_col, text_col).alias("key")).join(
        materialize(plan_df), "key"
    )
    return joined_df.selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source.name AS source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 42,
    fan_in: int = FAN_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, replicating each row unchanged according to its ``plan_mix`` copy count."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    plan_df = _compute_copy_counts(
        _build_sampling_units(docs, id_col, text_col, source_col),
        weights,
        fraction,
        max_copies,
        seed,
        fan_in,
    )
    selected_df = materialize(
        plan_df.filter("copies > 0").select(
            col("key").alias(key_col), col("copies").alias(copies_col)
        )
    )
    joined_df = docs.withColumn(key_col, row_key(id_col, source_col, text_col)).join(
        selected_df.hint("shuffle_hash"), key_col
    )
    return joined_df.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )
