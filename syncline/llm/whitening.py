"""PCA whitening: project embeddings onto their top principal components, each scaled to unit variance.

The mean is computed first, and vectors are centred before they are multiplied, so a large common offset causes no
loss of precision. Tasks emit only partial sums. The data collected to and broadcast from the driver is at most a
d x d matrix for d dimensions, regardless of the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from syncline.llm.columns import bind_once
from syncline.llm.eigen import EPSILON, compute_top_eigenpairs
from syncline.sources.folders import scratch_space

# A covariance matrix of this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096
# Sums of products of entries up to this magnitude cannot overflow.
MAX_ENTRY = 1e100
# Each task emits a full matrix, so give it at least this many vectors per matrix row.
VECTORS_PER_MATRIX_ROW = 16


@dataclass(frozen=True)
class Centroid:
    """The vector count ``n`` and the per-dimension ``sums``, which are exact for integer vectors."""

    n: int
    sums: tuple[Fraction, ...]

    def parts(self) -> np.ndarray:
        """Return the mean as two rows to subtract in order: the nearest doubles and their rounding residuals."""
        means = [total / self.n for total in self.sums]
        return np.array(
            [
                [float(mean) for mean in means],
                [float(mean - Fraction(float(mean))) for mean in means],
            ]
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, with unit-length ``components`` as columns, sorted by descending ``variances``.

    ``identity_error`` is measured on the whitened training vectors: the largest absolute entry of their
    covariance minus the identity.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(vectors: DataFrame, n_components: int = 16) -> WhiteningModel:
    """Fit a whitening model on the distinct ``embedding`` values, so that duplicates do not bias the components.

    Uses the population covariance (divisor n). Vectors that are null or empty, or contain a null, a NaN or an entry
    beyond :data:`MAX_ENTRY`, are excluded. Only vectors of the most common length are used, with ties going to the
    longest. A zero-variance direction cannot be scaled, so there may be fewer components than requested, and none
    for fewer than two vectors. Equal variances get an arbitrary orthonormal basis of their eigenspace. Other
    columns are ignored.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    with scratch_space(vectors.sparkSession) as stage:
        distinct = stage(_filter_valid_vectors(vectors.select("embedding")).distinct())
        centroid = _compute_centroid(distinct)
        n_dimensions = len(centroid.sums)
        if n_dimensions > MAX_DIMENSIONS:
            raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
        if centroid.n < 2:
            return WhiteningModel(
                centroid, np.zeros((n_dimensions, 0)), np.zeros(0), 0.0, 0.0
            )

        train_vectors = distinct.filter(F.size("embedding") == n_dimensions)
        covariance = _compute_covariance(train_vectors, centroid)
        variances, components = compute_top_eigenpairs(covariance, n_components)
        has_variance = variances > n_dimensions * EPSILON * covariance.trace()
        variances, components = variances[has_variance], components[:, has_variance]
        error = _compute_covariance(
            train_vectors, centroid, components / np.sqrt(variances)
        ) - np.eye(len(variances))
    return WhiteningModel(
        centroid,
        components,
        variances,
        float(covariance.trace()),
        float(np.abs(error).max(initial=0)),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, an array with the coordinate of the row's ``embedding`` on each component.

    Rows with a vector that :func:`fit_whitening` would exclude are dropped. Null ids and duplicate rows are passed
    through, other columns are kept except an existing ``whitened``, and empty input gives empty output.
    """
    projection = model.components / np.sqrt(model.variances)
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (model.centre.parts(), projection)
    )

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _center_and_project(embeddings, *broadcast_model.value)
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * points.shape[1], points.ravel()
        )

    return _filter_valid_vectors(vectors, len(model.centre.sums)).withColumn(
        "whitened", project("embedding")
    )


def _filter_valid_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """Keep valid vectors using a single predicate, since Spark recomputes a derived ``embedding`` for each one."""

    def is_valid(entries: Column) -> Column:
        has_valid_length = (F.size(entries) > 0) & (
            length is None or F.size(entries) == length
        )
        return has_valid_length & F.forall(
            entries, lambda entry: F.abs(entry.cast("double")) <= MAX_ENTRY
        )

    return vectors.filter(bind_once(F.col("embedding"), is_valid))


def _compute_centroid(vectors: DataFrame) -> Centroid:
    """Compute the centroid of the vectors with the most common length."""
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    total = F.sum(
        F.col("entry").cast("decimal(38, 0)" if is_integral else "double")
    ).alias("total")
    entries = vectors.select(
        F.size("embedding").alias("length"),
        F.posexplode("embedding").alias("dimension", "entry"),
    )
    totals = entries.groupBy("length", "dimension").agg(F.count("*").alias("n"), total)
    top_rows = totals.orderBy(F.desc("n"), F.desc("length"), "dimension").take(
        MAX_DIMENSIONS + 1
    )
    if not top_rows:
        return Centroid(0, ())
    return Centroid(
        top_rows[0].n,
        tuple(Fraction(row.total) for row in top_rows[: top_rows[0].length]),
    )


def _compute_covariance(
    vectors: DataFrame, centroid: Centroid, projection: np.ndarray | None = None
) -> np.ndarray:
    """Compute the covariance matrix of the vectors, after applying ``projection`` if given.

    Each task sums the outer products of its centred vectors, and the partial matrices are summed by row in a shuffle.
    A partition holds few high-dimensional vectors, so partitions are coalesced until each matrix is small relative
    to its input.
    """
    size = len(centroid.sums) if projection is None else projection.shape[1]
    sc = vectors.sparkSession.sparkContext
    broadcast_model = sc.broadcast((centroid.parts(), projection))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            points = _center_and_project(batch["embedding"], *broadcast_model.value)
            products += points.T @ points
        yield _matrix_rows_to_batch(dict(enumerate(products)))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = {}
        for batch in batches:
            for row_index, entries in zip(
                batch["number"].to_pylist(), batch["entries"].to_pylist(), strict=True
            ):
                rows[row_index] = rows.get(row_index, 0) + np.frombuffer(entries)
        yield _matrix_rows_to_batch(rows)

    schema = "number int, entries binary"
    n_tasks = max(
        centroid.n // (VECTORS_PER_MATRIX_ROW * max(size, 1)), sc.defaultParallelism
    )
    partial_sums = vectors.coalesce(min(n_tasks, 2**31 - 1)).mapInArrow(
        sum_outer_products, schema
    )
    summed = (
        partial_sums.repartition("number")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    )
    broadcast_model.destroy()
    return (
        np.array([np.frombuffer(entries) for _, entries in sorted(summed)]).reshape(
            size, size
        )
        / centroid.n
    )


def _matrix_rows_to_batch(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    entries = pa.array([row.tobytes() for row in rows.values()], pa.binary())
    return pa.record_batch(
        {"number": pa.array(list(rows), pa.int32()), "entries": entries}
    )


def _center_and_project(
    embeddings: pa.Array, mean_parts: np.ndarray, projection: np.ndarray | None
) -> np.ndarray:
    """Centre and optionally project vectors. Longs can exceed double precision, so they are centred in two halves."""
    entries = (
        embeddings.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(embeddings), mean_parts.shape[1])
    )
    low = np.fmod(entries, 2**32) if entries.dtype == np.int64 else 0
    centred = (entries - low) - mean_parts[0] + low - mean_parts[1]
    return centred if projection is None else centred @ projection
