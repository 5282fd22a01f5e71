"""Compress vectors to one byte per subvector, using product quantisation with codebooks trained by ball k-means.

Components are fixed-point integers, so sums are order-independent and codes are identical on any Spark cluster.
Codebooks are trained on all rows. Each iteration is one pass without a shuffle: it stages each row with its new
centroid assignments, from which the next iteration builds the balls, and each task emits one row of partial sums.
Only the totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import quoted, require_columns
from helioframe.llm import ball_kmeans
from helioframe.llm.batches import (
    apply_kernel,
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
)
from helioframe.llm.staging import stage
from helioframe.session import ship_package
from helioframe.settings import require_positive

_CODE_BYTES_PER_CHUNK = 1 << 14
_MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings for training `parts` codebooks of `entries` centroids each, over `rounds` iterations.

    A component x is converted to fixed point as floor(`scale` * x).
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        require_positive(
            parts=self.parts, entries=self.entries, rounds=self.rounds, scale=self.scale
        )
        if self.entries > _MAX_CODEBOOK_ENTRIES:
            raise ValueError(
                f"a byte numbers at most {_MAX_CODEBOOK_ENTRIES} entries, got {self.entries}"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / `scale`. `entries` is indexed by (part, centroid, component)."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def moved_to(self, totals: np.ndarray) -> "Codebooks":
        """Return codebooks with each centroid at the floored mean of its cluster, given the counts and sums.

        Centroids of empty clusters are unchanged.
        """
        counts, sums = totals[..., :1], totals[..., 1:]
        return Codebooks(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.entries),
            self.scale,
        )


def _is_finite(vector: Column) -> Column:
    # array_contains returns null instead of false if the array has a null element.
    has_no_nan = ~F.array_contains(vector, float("nan"))
    return (
        has_no_nan
        & ~F.array_contains(vector, float("inf"))
        & ~F.array_contains(vector, float("-inf"))
    )


def _pack_fixed_point(vectors: pa.Array, n_parts: int, scale: int) -> pa.Array:
    """Pack equal-length vectors as binary 32-bit integers, which Spark transfers much faster than arrays."""
    fixed_point = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    ).reshape(len(vectors), -1)
    if np.linalg.norm(fixed_point, axis=1).max() >= np.sqrt(2.0**61 / n_parts):
        raise OverflowError(
            f"at scale {scale}, a vector is too long for its squared distances to fit 64 bits"
        )
    return to_binary_array(
        fixed_point.astype(np.int32).ravel(),
        np.arange(len(fixed_point) + 1) * fixed_point.shape[1],
    )


def _unpack_subvectors(packed: pa.Array, n_parts: int) -> np.ndarray:
    """Unpack the output of `_pack_fixed_point` into an array indexed by (part, vector, component)."""
    components = (
        flatten_bytes(packed)[0].view(np.int32).reshape(len(packed), n_parts, -1)
    )
    return np.ascontiguousarray(components.swapaxes(0, 1), np.int64)


def _assign_codes(
    subvectors: np.ndarray, codebooks: Codebooks, codes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid ids, indexed by (part, vector), and each vector's squared error.

    `codes` holds the previous assignments, or is all null if there are none.
    """
    if codes.null_count:
        assignments = list(
            map(ball_kmeans.assign_afresh, subvectors, codebooks.entries)
        )
    else:
        previous_ids = flatten_bytes(codes)[0].reshape(len(codes), -1).T
        assignments = list(
            map(ball_kmeans.reassign, subvectors, codebooks.entries, previous_ids)
        )
    return np.array([part.entries for part in assignments], np.uint8), sum(
        part.distances for part in assignments
    )


def _run_assignment_step(packed_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Assign each `packed` vector a new `code` and `error`. Each task appends a row with only its partial `sums`."""
    ship_package(packed_df.sparkSession)
    n_parts, n_centroids, subvector_dim = codebooks.entries.shape
    df = packed_df.selectExpr(
        "row",
        "packed",
        "code",
        "bigint(NULL) AS error",
        "CAST(NULL AS array<bigint>) AS sums",
    )

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_centroids, 1 + subvector_dim), np.int64)
        chunk = None
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["packed"])
        ):
            subvectors = _unpack_subvectors(chunk["packed"], n_parts)
            assignments, errors = _assign_codes(subvectors, codebooks, chunk["code"])
            for part_totals, centroid_ids, points in zip(
                totals, assignments, subvectors
            ):
                for position, values in enumerate((1, *points.T)):
                    np.add.at(part_totals[:, position], centroid_ids, values)
            codes = to_binary_array(
                assignments.T.ravel(), np.arange(len(chunk) + 1) * n_parts
            )
            yield pa.record_batch(
                [chunk["row"], chunk["packed"], codes, errors, chunk["sums"]],
                chunk.schema,
            )
        if chunk is not None:
            yield pa.RecordBatch.from_pylist([{"sums": totals.ravel()}], chunk.schema)

    return df.mapInArrow(assign_centroids, df.schema.toNullable())


def _collect_centroid_sums(assigned_df: DataFrame, codebooks: Codebooks) -> np.ndarray:
    totals = (
        assigned_df.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    return (
        totals.sort_by("pos")["total"]
        .to_numpy()
        .reshape(*codebooks.entries.shape[:2], -1)
    )


def _init_assignments(vectors: DataFrame, column: str) -> DataFrame:
    require_columns(vectors, ("vec_id", column), "the vectors")
    passthrough_cols = vectors.drop(column, "code", "error").columns
    row = F.struct(*map(quoted, passthrough_cols))
    valid_df = vectors.filter(_is_finite(F.col(column)))
    return valid_df.select(
        row.alias("row"), F.col(column).alias("vector"), F.expr("binary(NULL) AS code")
    )


def _matches_dimension(codebooks: Codebooks) -> Column:
    return F.expr(f"size(vector) = {codebooks.dimension} AND size(vector) > 0")


def _members(unassigned_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def pack(vectors: pa.Array) -> list[pa.Array]:
        return [_pack_fixed_point(vectors, len(codebooks.entries), codebooks.scale)]

    return apply_kernel(
        unassigned_df.filter(_matches_dimension(codebooks)),
        F.col("vector"),
        pack,
        "packed binary",
    )


def _encode_vectors(
    packed_df: DataFrame, unassigned_df: DataFrame, codebooks: Codebooks
) -> DataFrame:
    encoded_df = (
        _run_assignment_step(packed_df, codebooks)
        .filter("sums IS NULL")
        .select("row.*", "code", "error")
    )
    return encoded_df.union(
        unassigned_df.filter(~_matches_dimension(codebooks)).select(
            "row.*", "code", F.lit(None)
        )
    )


def _init_codebooks(
    unassigned_df: DataFrame, settings: QuantizationSettings
) -> Codebooks:
    divisible_df = unassigned_df.filter(
        f"size(vector) > 0 AND size(vector) % {settings.parts} = 0"
    )

    def collect_seeds(candidates_df: DataFrame) -> pa.Array:
        sorted_df = candidates_df.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        return (
            sorted_df.limit(settings.entries)
            .select("vector")
            .toArrow()["vector"]
            .combine_chunks()
        )

    seeds = collect_seeds(divisible_df)
    if not len(seeds):
        return Codebooks(np.zeros((settings.parts, 0, 0), np.int64), settings.scale)
    if len(seeds.value_lengths().unique()) > 1:
        seeds = collect_seeds(divisible_df.filter(F.size("vector") == len(seeds[0])))
    return Codebooks(
        _unpack_subvectors(
            _pack_fixed_point(seeds, settings.parts, settings.scale), settings.parts
        ),
        settings.scale,
    )


def train_and_compress(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    column: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors, and replace `column` with `code` (a centroid id per part) and squared `error`.

    Rows whose vector is null, or has a null or non-finite component, are dropped. Codebooks are initialised from the
    vectors with the smallest `vec_id` (nulls last, ties broken by vector), and have fewer centroids if there are too
    few rows. The first vector that splits into equal parts sets the dimension. Vectors of any other length, including
    empty ones, are excluded from training and get a null code and error. Duplicate rows all count in training and are
    preserved, existing `code` or `error` columns are replaced, and empty input produces empty output. The job fails
    if squared errors could overflow 64 bits.
    """
    unassigned_df = _init_assignments(vectors, column)
    codebooks = _init_codebooks(unassigned_df, settings)
    packed_df = _members(unassigned_df, codebooks)
    previous_staged = None
    for _ in range(settings.rounds if codebooks.dimension else 0):
        staged = stage(_run_assignment_step(packed_df, codebooks), "vector-entries")
        if previous_staged is not None:
            previous_staged.folder.discard()
        packed_df = staged.rows.filter("sums IS NULL")
        previous_staged = staged
        codebooks = codebooks.moved_to(_collect_centroid_sums(staged.rows, codebooks))
    return _encode_vectors(packed_df, unassigned_df, codebooks), codebooks


def compress(
    vectors: DataFrame, codebooks: Codebooks, column: str = "embedding"
) -> DataFrame:
    """Encode new vectors with trained codebooks. Edge cases are handled as in `train_and_compress`."""
    unassigned_df = _init_assignments(vectors, column)
    return _encode_vectors(_members(unassigned_df, codebooks), unassigned_df, codebooks)


def decompress(
    encoded_df: DataFrame, codebooks: Codebooks, column: str = "embedding"
) -> DataFrame:
    """Add or replace `column` with the vector reconstructed from each `code`. Null codes decode to null."""
    require_columns(encoded_df, ("code",), "the codes")
    n_parts = len(codebooks.entries)

    def decode(codes: pa.Array) -> list[pa.Array]:
        centroid_ids, byte_offsets = flatten_bytes(codes)
        values = (
            codebooks.entries[
                np.arange(n_parts), centroid_ids.reshape(-1, n_parts)
            ].ravel()
            / codebooks.scale
        )
        offsets = byte_offsets // n_parts * codebooks.dimension
        return [
            pa.ListArray.from_arrays(
                offsets, values.astype(np.float32), mask=codes.is_null()
            )
        ]

    return apply_kernel(
        encoded_df,
        F.col("code"),
        decode,
        f"{quoted(column)} array<float>",
        _CODE_BYTES_PER_CHUNK,
    )
