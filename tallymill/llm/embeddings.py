"""Exact grouping of near-duplicate embeddings, using tiled int8 matrix products with proven error bounds.

A unit vector u is quantised to integer codes and a scale, with a quantisation error of known norm e(u).
By Cauchy-Schwarz, the dot product of two quantised vectors differs from their cosine similarity by at most
e(u) + e(v) + e(u) e(v). Tiles of codes are multiplied pairwise, and only the candidate pairs that
this bound cannot rule out are recomputed in double precision, so there are no false negatives.

Identical vectors are deduplicated first. Vector pairs are never materialised as rows: a tile pair returns at
most one row per vector. Runtime is quadratic in the number of distinct vectors and spread evenly across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import exact_column
from tallymill.llm.linking import compute_components, merge_labels, with_component
from tallymill.operators.joins import lookup_join
from tallymill.plans.limits import shuffle_partitions
from tallymill.plans.snapshot import Snapshot

_DIGEST_COLUMNS = ["digest1", "digest2"]
_TILE_PAIR_KEY = ["width", "low", "high"]
_TILE_SCHEMA = (
    "width int, tile bigint, points binary, codes binary, scales binary, errors binary"
)
_ROWS_PER_CHUNK = 64
_ROUNDING_TOLERANCE = 1e-6


def group_similar_vectors(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = 0.9,
    tile_bytes: int = 1 << 21,
) -> DataFrame:
    """Group vectors by cosine similarity and return ``vec_id, n_links, component_id, kept`` for each row.

    Ids are integers. Vectors are linked if their similarity is at least ``min_cosine``. ``n_links`` counts directly
    linked rows, ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    A vector that is null, empty, zero, or has a null or non-finite element has no links, and vectors of
    different dimensions are never linked. A row with a null id has no links, has a null component
    and is kept. Duplicate rows are linked to each other, and rows that share an id share a component.
    Other input columns are ignored. ``tile_bytes``, the size of a tile's codes, affects only speed and memory.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    is_valid = "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    df = vectors.select(
        exact_column(vec_id).cast("bigint").alias("vec_id"),
        exact_column(embedding).alias("vector"),
    )
    df = df.selectExpr(
        "*",
        f"if({is_valid}, xxhash64(vector), NULL) AS digest1",
        "xxhash64(1, vector) AS digest2",
    )
    distinct_vectors = Snapshot(
        df.where("digest1 IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.expr("min(vec_id) AS original"),
            F.expr("count(*) AS copies"),
            F.expr("any_value(vector) AS vector"),
        )
        .withColumn("point", F.monotonically_increasing_id()),
        n_codes="coalesce(sum(size(vector)), 0)",
    )
    # Each tile is replicated once per other tile, so make tiles as large as memory and parallelism allow.
    n_tasks = shuffle_partitions(vectors.sparkSession)
    n_tiles = max(
        math.ceil(distinct_vectors.metrics["n_codes"] / tile_bytes),
        math.isqrt(2 * n_tasks),
    )
    candidates = Snapshot(
        _find_candidate_vectors(distinct_vectors.df, n_tiles, min_cosine)
    )
    links = candidates.replaced_by(
        Snapshot(
            candidates.df.join(
                distinct_vectors.df.drop(*_DIGEST_COLUMNS).hint("merge"), "point"
            )
            .groupBy(*_TILE_PAIR_KEY)
            .applyInArrow(
                lambda table: _link_candidates(table, min_cosine),
                "point long, original long, root long, n long",
            )
        )
    )

    degrees = links.df.groupBy("point").agg(F.expr("sum(n) AS n"))
    link_counts = distinct_vectors.df.join(degrees.hint("merge"), "point", "left")
    link_counts = link_counts.selectExpr(
        *_DIGEST_COLUMNS, "original", "copies - 1 + coalesce(n, 0) AS n_links"
    ).where("n_links > 0")
    members = Snapshot(
        lookup_join(df.drop("vector"), link_counts, _DIGEST_COLUMNS, "left").drop(
            *_DIGEST_COLUMNS
        )
    ).df
    duplicate_links = members.where("vec_id != original").select("vec_id", "original")
    components = compute_components(
        links.df.select("original", "root").union(duplicate_links)
    )
    for snapshot in distinct_vectors, links:
        snapshot.discard()
    labelled_df = with_component(
        members.selectExpr("vec_id", "coalesce(n_links, 0) AS n_links"),
        components,
        "vec_id",
    )
    return labelled_df.withColumn("kept", F.expr("vec_id <=> component_id"))


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``scales * codes``, with the norm of each vector's quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise rows to unit length and quantise them to int8. Rows must be non-zero."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def possible_partners(
        self, other: QuantisedVectors, min_cosine: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the rows of ``other`` that may reach ``min_cosine``; only later rows in a self-join."""
        # Sums of int8 products are integers, which floating point represents exactly and multiplies fastest.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        )
        columns = other.codes.T.astype(exact_dtype)
        column_scales = other.scales.astype(exact_dtype)
        threshold = 1 + min_cosine - _ROUNDING_TOLERANCE
        for start in range(0, len(self.codes), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            products = self.codes[chunk].astype(exact_dtype) @ columns
            products *= column_scales
            scales = self.scales[chunk]
            margins = 1 + self.errors[chunk]
            for row in np.flatnonzero(
                scales * products.max(axis=1) + margins * (1 + other.errors.max())
                >= threshold
            ):
                candidates = np.flatnonzero(
                    scales[row] * products[row] + margins[row] * (1 + other.errors)
                    >= threshold
                )
                candidates = (
                    candidates[candidates > start + row]
                    if other is self
                    else candidates
                )
                if len(candidates):
                    yield start + row, candidates


def _find_candidate_vectors(
    distinct_vectors: DataFrame, n_tiles: int, min_cosine: float
) -> DataFrame:
    """Return ``width, low, high, tile, point`` for the vectors that may have a link within each tile pair."""
    tiles = (
        distinct_vectors.selectExpr(
            "size(vector) AS width",
            f"pmod(digest1, {n_tiles}) AS tile",
            "point",
            "vector",
        )
        .groupBy("width", "tile")
        .applyInArrow(_pack_tile, _TILE_SCHEMA)
    )
    tile_pairs = (
        tiles.selectExpr("*", f"explode(sequence(0L, {n_tiles - 1}L)) AS other")
        .selectExpr(
            *tiles.columns, "least(tile, other) AS low", "greatest(tile, other) AS high"
        )
        .repartition(shuffle_partitions(distinct_vectors.sparkSession), *_TILE_PAIR_KEY)
    )
    schema = "width int, low bigint, high bigint, tile bigint, point bigint"
    return tile_pairs.groupBy(*_TILE_PAIR_KEY).applyInArrow(
        lambda table: _screen_tile_pair(table, min_cosine), schema
    )


def _pack_tile(tile: pa.Table) -> pa.Table:
    arrays = {
        "points": tile["point"].to_numpy(),
        **vars(QuantisedVectors.of(_to_scaled_matrix(tile))),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"width": tile["width"][:1], "tile": tile["tile"][:1], **packed})


def _screen_tile_pair(tile_pair: pa.Table, min_cosine: float) -> pa.Table:
    rows = tile_pair.to_pylist()
    tiles = [
        QuantisedVectors(
            np.frombuffer(row["codes"], np.int8).reshape(-1, row["width"]),
            np.frombuffer(row["scales"]),
            np.frombuffer(row["errors"]),
        )
        for row in rows
    ]
    is_candidate = [np.zeros(len(tile.codes), bool) for tile in tiles]
    # A tile paired with an empty tile also forms a one-row group, but must not be compared with itself again.
    if len(rows) == 2 or rows[0]["low"] == rows[0]["high"]:
        for row, neighbours in tiles[0].possible_partners(tiles[-1], min_cosine):
            is_candidate[0][row] = is_candidate[-1][neighbours] = True
    point_ids = [
        np.frombuffer(row["points"], np.int64)[mask]
        for row, mask in zip(rows, is_candidate)
    ]
    keys = tile_pair.select([*_TILE_PAIR_KEY, "tile"]).take(
        np.repeat(np.arange(len(rows)), list(map(len, point_ids)))
    )
    return keys.append_column("point", pa.array(np.concatenate(point_ids)))


def _link_candidates(candidates: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile pair's candidates and return each linked vector's count of linked rows and local component label."""
    vectors = _to_scaled_matrix(candidates)
    counts = candidates["copies"].to_numpy()
    roots = candidates["original"].to_numpy().copy()
    tile_ids = candidates["tile"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    tile_rows = [np.flatnonzero(tile_ids == tile) for tile in np.unique(tile_ids)]
    tiles = [QuantisedVectors.of(vectors[indices]) for indices in tile_rows]
    n_links = np.zeros(len(vectors), np.int64)
    for local_row, local_neighbours in tiles[0].possible_partners(
        tiles[-1], min_cosine
    ):
        row = tile_rows[0][local_row]
        neighbours = tile_rows[-1][local_neighbours]
        neighbours = neighbours[
            vectors[neighbours] @ vectors[row] / (norms[neighbours] * norms[row])
            >= min_cosine
        ]
        n_links[row] += counts[neighbours].sum()
        n_links[neighbours] += counts[row]
        merge_labels(roots, row, neighbours)
    columns = {
        "point": candidates["point"],
        "original": candidates["original"],
        "root": roots,
        "n": n_links,
    }
    return pa.table(columns).filter(n_links > 0)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64 rows, scaled by powers of two to avoid overflow or underflow when squared."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
