"""Near-duplicate embedding detection with a product-quantized inverted index (IVF-PQ) and exact cosine reranking.

Every distinct vector is stored as a PQ code in its nearest list and probes several nearby lists as
a query. Lookup tables give its distance to each code there. Each code's quantization error is known,
so by the triangle inequality this filter drops no true neighbour: recall depends only on the probes.
Long lists are split into tiles of bounded size, which emit counts and star edges instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from flowgauge.llm.arrays import to_list_array, flatten_lists
from flowgauge.llm.components import (
    BROADCAST_BYTES,
    find_min_reachable_nodes,
    with_component_minimum,
)
from flowgauge.llm.quantizer import ProductQuantizer
from flowgauge.operators.joins import skew_aware_join
from flowgauge.session import materialize, ship_package

MIN_COSINE = 0.93
_SAMPLES_PER_LIST = 8
_BATCH_SIZE = 1024
# Allows for rounding error in the single-precision lookup tables.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the IVF-PQ index.

    The quantizer is fitted on at most ``sample_size`` vectors; every vector is indexed and searched.
    ``lists`` defaults to the square root of the number of distinct vectors, capped at an eighth of
    ``sample_size``. A task compares about ``tile`` by ``tile`` vectors at a time.
    """

    lists: int | None = None
    probes: int = 8
    subspaces: int = 16
    sample_size: int = 32_768
    tile: int = 1024


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), -1)


def _to_unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(lists).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_quantizer(
    nodes_df: DataFrame, settings: IndexSettings
) -> ProductQuantizer | None:
    """Fit on a hash-based sample of the vectors with the most common dimension. Return None for empty input."""
    most_common = (
        nodes_df.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common is None:
        return None
    dim, num_vectors = most_common
    is_sampled = (
        pmod(xxhash64("digest"), num_vectors) < 1.1 * settings.sample_size + 100
    )
    sample_df = (
        nodes_df.filter((size("vector") == dim) & is_sampled)
        .orderBy("digest")
        .limit(settings.sample_size)
    )
    num_lists = settings.lists or min(
        math.isqrt(num_vectors), math.ceil(settings.sample_size / _SAMPLES_PER_LIST)
    )
    return ProductQuantizer.fit(
        _to_unit_vectors(sample_df.select("vector").toArrow()["vector"]),
        num_lists,
        settings.subspaces,
    )


def _encode_vectors(
    nodes_df: DataFrame, quantizer: Broadcast, num_probes: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        for chunk in chunks:
            dims = chunk["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = chunk.filter(dims == dim)
                vectors = _to_unit_vectors(rows["vector"])
                list_ids = quantizer.value.nearest_lists(vectors, num_probes)
                codes, errors = quantizer.value.encode(vectors, list_ids[:, 0])
                for name, matrix in (
                    ("lists", list_ids),
                    ("code", codes.view(np.int8)),
                ):
                    rows = rows.append_column(
                        name,
                        to_list_array(
                            matrix.ravel(), np.arange(len(rows)) * matrix.shape[1]
                        ),
                    )
                yield rows.append_column("error", pa.array(errors, pa.float32()))

    vectors_df = nodes_df.select("node", "label", "copies", "vector")
    return vectors_df.mapInArrow(
        encode_batches,
        f"{vectors_df.schema.toDDL()}, lists ARRAY<INT>, code ARRAY<TINYINT>, error FLOAT",
    )


def _assign_tiles(encoded_df: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each query across its column of the list's tile grid, and each member also across its row."""
    list_keys = ["label", "width", "list_id"]
    probes_df = encoded_df.select(
        "*",
        size("vector").alias("width"),
        posexplode("lists").alias("probe", "list_id"),
    )
    grids_df = probes_df.groupBy(*list_keys).agg(
        ceil(count_if(col("probe") == 0) / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    own_row = expr("if(probe = 0, pmod(xxhash64(node), rows), -1)")
    own_column = expr("pmod(hash(node), columns)")
    assigned_df = skew_aware_join(
        probes_df,
        grids_df.filter("rows > 0"),
        list_keys,
        broadcast_bytes=BROADCAST_BYTES,
    )
    assigned_df = assigned_df.withColumns(
        {"own_row": own_row, "own_column": own_column}
    )
    column_tiles = "transform(sequence(0L, rows - 1), at -> named_struct('tile_row', at, 'tile_column', own_column))"
    row_tiles = "transform(sequence(0L, columns - 1), at -> named_struct('tile_row', own_row, 'tile_column', at))"
    tiles = f"array_union({column_tiles}, if(probe = 0, {row_tiles}, array()))"
    return assigned_df.select("*", inline(expr(tiles))).selectExpr(
        f"struct({', '.join(list_keys)}, tile_row, tile_column) AS tile",
        "tile_row = own_row AS is_member",
        "tile_column = own_column AS is_query",
        *("list_id", "node", "copies", "vector", "lists", "code", "error"),
    )


def _find_similar_pairs(
    tile: pa.Table, quantizer: ProductQuantizer, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's similar pairs as row indices. Vectors that probe each other's lists are paired only once."""
    members, queries = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_member", "is_query")
    )
    node_ids = tile["node"].to_numpy()
    list_ids = _to_matrix(tile["lists"])
    vectors = _to_unit_vectors(tile["vector"])

    codes = _to_matrix(tile["code"]).view(np.uint8)[members]
    max_distance = (
        math.sqrt(2 - 2 * min_cosine) + tile["error"].to_numpy()[members, None]
    )
    is_candidate = (
        quantizer.asymmetric_distances(
            codes, vectors[queries], tile["list_id"][0].as_py()
        )
        <= max_distance**2 + _TOLERANCE
    )
    is_candidate &= members[:, None] != queries
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    members = members[rows]
    queries = queries[columns]
    is_candidate = is_candidate[np.ix_(rows, columns)]

    is_mutual = (list_ids[members, None, :] == list_ids[None, queries, :1]).any(axis=2)
    is_candidate &= ~is_mutual | (node_ids[members, None] < node_ids[queries])
    rows, columns = np.nonzero(
        is_candidate & (vectors[members] @ vectors[queries].T >= min_cosine)
    )
    return members[rows], queries[columns]


def _search_neighbours(
    nodes_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return, per tile and matched vector, the number of matching rows and the centre of its local component."""
    quantizer = nodes_df.sparkSession.sparkContext.broadcast(
        _fit_quantizer(nodes_df, settings)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_similar_pairs(tile, quantizer.value, min_cosine)
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        centres = node_ids[find_min_reachable_nodes(len(tile), left, right)]
        return pa.table({"node": node_ids, "links": degrees, "centre": centres}).filter(
            degrees > 0
        )

    tiles_df = _assign_tiles(
        materialize(_encode_vectors(nodes_df, quantizer, settings.probes)),
        settings.tile,
    )
    return materialize(
        tiles_df.groupBy("tile").applyInArrow(
            search_tile, "node LONG, links LONG, centre LONG"
        )
    )


def embedding_components(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Vectors match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. Without ``label_col`` all rows are compared.

    Each row gets ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its component) and ``kept`` (whether that id is its own).

    A row has no matches if its label is null, or its vector is null, empty, zero, or has a null
    or non-finite element. Duplicate rows match each other. A row with a null id can match, but
    never supplies the component id. Other columns are ignored.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The least cosine must be at least -1 and below 1.")
    ship_package(embeddings_df.sparkSession)
    label = col(label_col) if label_col else lit(0)
    is_valid = """label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    vectors_df = embeddings_df.select(
        col(id_col).alias("vec_id"),
        label.alias("label"),
        col(vector_col).alias("vector"),
    )
    vectors_df = vectors_df.withColumn(
        "digest",
        expr(f"if({is_valid}, unhex(sha2(to_json(struct(label, vector)), 256)), X'')"),
    )

    grouped = vectors_df.filter(is_valid).groupBy("digest", "label", "vector")
    deduplicated_df = grouped.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes_df = materialize(
        deduplicated_df.withColumn("node", monotonically_increasing_id())
    )

    matches_df = _search_neighbours(nodes_df, min_cosine, settings)
    edges_df = matches_df.filter("node != centre").select(
        "node", array("centre").alias("neighbours")
    )
    components_df = (
        with_component_minimum(
            nodes_df.select("node", "digest", "copies", "first"), edges_df, "first"
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr("digest", "coalesce(links, 0) + copies - 1 AS n_links", "minimum")
    )
    members_df = materialize(vectors_df.select("vec_id", "digest"))
    return skew_aware_join(
        members_df, components_df, ["digest"], "left", BROADCAST_BYTES
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(minimum, vec_id) AS component_id",
        "coalesce(minimum, vec_id) <=> vec_id AS kept",
    )
