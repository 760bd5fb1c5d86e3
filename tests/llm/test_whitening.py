"""Test the eigensolver against LAPACK and whitening against a local NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from syncline.llm import whitening as module
from syncline.llm.eigen import Tridiagonal, compute_top_eigenpairs
from syncline.llm.whitening import fit_whitening, whiten
from tests.llm.support import with_conflicting_columns


def make_matrix_with_eigenvalues(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


# "close_pairs" is a Wilkinson matrix, with pairs of eigenvalues that agree to as many as 14 digits.
MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 5, 90)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 12 + [2.0] * 12 + [0.0] * 16),
    "clustered": make_matrix_with_eigenvalues(1 + 1e-15 * np.arange(40) ** 2),
    "tiny": 1e-200 * make_matrix_with_eigenvalues(np.arange(8.0)),
    "blocks": np.kron(np.eye(4), make_matrix_with_eigenvalues([1.0, 2.0, 3.0])),
    "identity": np.eye(20),
    "ones": np.ones((30, 30)),
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
    "two": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "close_pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
}


def make_embeddings_df(spark, vectors, element_type=pa.float64()):
    ids = pa.array(range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )
    return spark.createDataFrame(table).repartition(5)


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("n_pairs", [16, 100])
def test_eigenpairs(name, n_pairs):
    matrix = MATRICES[name]
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * (np.abs(expected).max() or 1)
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, n_pairs)
    assert np.abs(eigenvalues - expected[:n_pairs]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_sturm_counts():
    tridiagonal = Tridiagonal.of(
        make_matrix_with_eigenvalues([0.1, 0.2, 0.2, 0.7, 0.9])
    )
    assert tridiagonal.count_below(np.array([-1, 0.15, 0.3, 0.8, 2])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("offset", [0, 1e9])
def test_whitening_ignores_offsets_duplicates_and_invalid_vectors(spark, offset):
    rng = np.random.default_rng(1)
    points = (
        np.round(rng.standard_normal((700, 24)) @ rng.standard_normal((24, 24)) * 64)
        / 64
    )
    valid_vectors = (points + offset).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        valid_vectors[0] * 2,
        *(
            [invalid_value, *valid_vectors[0][1:]]
            for invalid_value in (None, math.nan, -math.inf, 1e200)
        ),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_vectors, *[valid_vectors[0]] * 400, *invalid_vectors]
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "whitened", "entry", "number"
    )
    model = fit_whitening(embeddings_df, 6)

    eigenvalues, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = (
        (points - points.mean(axis=0)) @ components[:, :6] / np.sqrt(eigenvalues[:6])
    )
    actual = np.array(
        [
            row.whitened
            for row in whiten(embeddings_df, model).orderBy("vec_id").collect()
        ]
    )
    assert model.centre.n == 700 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(
        eigenvalues[:6] / eigenvalues.sum(), rel=1e-12
    )
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected[[*range(700), *[0] * 400]], abs=1e-10
    )


def test_covariance_coalesces_small_partitions(spark):
    sc = spark.sparkContext
    points = np.random.default_rng(2).standard_normal((400, 32))
    embeddings_df = (
        make_embeddings_df(spark, points.tolist())
        .select("embedding")
        .repartition(10 * sc.defaultParallelism)
    )
    centroid = module._compute_centroid(embeddings_df)
    sc.setLocalProperty("spark.jobGroup.id", "covariance")
    try:
        assert module._compute_covariance(embeddings_df, centroid) == pytest.approx(
            np.cov(points.T, bias=True), abs=1e-13
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup("covariance")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts = [
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]
    assert 0 < max(task_counts) <= max(sc.defaultParallelism, 8)


def test_integer_sums_are_exact_beyond_int64_range(spark):
    model = fit_whitening(
        make_embeddings_df(spark, [[2**62 + 1, n] for n in range(4)], pa.int64())
    )
    assert model.centre.sums == (2**64 + 4, 6)
    assert model.variances == pytest.approx([1.25])


def test_whitening_handles_equal_variances_and_drops_zero_variance_components(spark):
    unit_vectors = [
        [sign * (axis == i) for i in range(5)] for axis in range(3) for sign in (1, -1)
    ]
    embeddings_df = make_embeddings_df(spark, unit_vectors, pa.float32())
    actual = np.array(
        [
            row.whitened
            for row in whiten(embeddings_df, fit_whitening(embeddings_df)).collect()
        ]
    )
    assert actual.T @ actual / 6 == pytest.approx(np.eye(3), abs=1e-12)


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None, []], []), ([[1.0, 2.0]] * 2, [[], []])]
)
def test_too_few_vectors_have_no_components(spark, vectors, expected):
    embeddings_df = make_embeddings_df(spark, vectors)
    assert [
        row.whitened
        for row in whiten(embeddings_df, fit_whitening(embeddings_df)).collect()
    ] == expected


def test_rejects_embeddings_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="at most 2 dimensions"):
        fit_whitening(make_embeddings_df(spark, [[1.0] * 5, [2.0] * 5]))
