"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest
covariance determinant. It is found by the concentration steps of Rousseeuw and Van Driessen (1999): select
the points nearest to the current estimate, then refit. Each step aggregates point moments into narrow
distance buckets (*rings*) and selects the innermost, so a group's points are never sorted or collected.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncline.operators.keyed import salted_lookup
from syncline.sources.folders import Stage

MAX_STEPS = 30

# A fit converges when a step lowers its log determinant by at most this, about 0.5% of each standard deviation.
_TOLERANCE = 0.05
_RINGS_PER_LOG_UNIT = 32
_CELLS_PER_LOG_UNIT = 128
_NORMAL = NormalDist()


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + _NORMAL.inv_cdf(probability) * variance**0.5) ** 3


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given an estimate's ``center`` and ``precision``."""
    terms = (
        f"{1 + (i < j)} * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}]) * precision[{i * n_dimensions + j}]"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], stage: Stage, support: float = 0.75
) -> DataFrame:
    """Fit each ``group``'s ``point`` arrays, returning ``n_points``, ``center``, ``covariance`` and ``precision``.

    Matrices are stored in row-major order and scaled for consistency with normal data. ``support`` is
    the fraction of points used in the estimate. The squares of ``min_stddevs`` are added to the
    variances, so the covariance stays invertible when a group is constant in some dimension.

    Each fit converges independently, so groups do not affect each other, and later steps aggregate only
    the few groups that are still improving. The estimate with the smallest determinant is returned per group.
    """
    if not 0.5 <= support < 1 or min(min_stddevs) <= 0:
        raise ValueError(
            "support must be in [0.5, 1) and every least deviation positive"
        )
    # Initial estimates are not fitted to a subset, so their determinants are not comparable with the first step's.
    active_fits = stage(
        _run_concentration_step(
            points,
            stage(_compute_initial_estimates(points, min_stddevs)),
            min_stddevs,
            support,
        )
    )
    history = [active_fits]
    while len(history) < MAX_STEPS and not active_fits.isEmpty():
        history.append(
            stage(_run_concentration_step(points, active_fits, min_stddevs, support))
        )
        active_fits = history[-1].filter(
            F.col("last_log_det") - F.col("log_det") > _TOLERANCE
        )
    best = F.min(
        F.struct("log_det", "n_points", "center", "covariance", "precision")
    ).alias("best")
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
        .drop("log_det")
    )


def shrink_estimates(
    hierarchies: DataFrame, n_dimensions: int, half_weight_points: int
) -> DataFrame:
    """Blend each row's ``estimates``, from the broadest group to the narrowest, into a ``center`` and ``precision``.

    An estimate from n points has weight ``n^2 / (n^2 + half_weight_points^2)`` against the blend of broader groups.
    The weight increases smoothly and is near zero for very small groups, which are sensitive to a single outlier.
    """

    def blend(prior: Column, estimate: Column) -> Column:
        weight = 1 / (1 + (half_weight_points / estimate["n_points"]) ** 2)
        for name in ("center", "covariance"):
            estimate = estimate.withField(
                name,
                F.zip_with(
                    prior[name],
                    estimate[name],
                    lambda old, new: old + weight * (new - old),
                ),
            )
        return estimate

    blended = hierarchies.withColumn(
        "blend", F.aggregate("estimates", F.get("estimates", 0), blend)
    )
    passthrough_cols = [name for name in hierarchies.columns if name != "estimates"]
    return _invert_covariance(
        blended.select(*passthrough_cols, F.inline(F.array("blend"))), n_dimensions
    ).select(*passthrough_cols, "center", "precision")


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute two initial estimates per group with diagonal covariance: one from quartiles and one from moments.

    Quartiles are computed from a log-scale histogram. Like a quantile sketch it uses bounded memory, but the
    result does not depend on how the points are partitioned.
    """

    def quartile_sql(i: int, quartile: int) -> str:
        bin_sql = (
            f"int(rint({_CELLS_PER_LOG_UNIT} * asinh(point[{i}] / {min_stddevs[i]})))"
        )
        quartile_bin = f"percentile({bin_sql}, array(0.25, 0.5, 0.75))[{quartile - 1}]"
        return f"{min_stddevs[i]} * sinh({quartile_bin} / {_CELLS_PER_LOG_UNIT})"

    dimensions = range(len(min_stddevs))
    normal_iqr = 2 * _NORMAL.inv_cdf(0.75)
    init_methods = {
        "quartiles": [
            (
                quartile_sql(i, 2),
                f"pow(({quartile_sql(i, 3)} - {quartile_sql(i, 1)}) / {normal_iqr}, 2)",
            )
            for i in dimensions
        ],
        "moments": [(f"avg(point[{i}])", f"var_pop(point[{i}])") for i in dimensions],
    }
    rows = (
        F.struct(
            F.lit(name).alias("start"),
            _array_expr([center for center, _ in stats]).alias("center"),
            _build_covariance_matrix(
                {(i, i): variance for i, (_, variance) in enumerate(stats)}, min_stddevs
            ),
        )
        for name, stats in init_methods.items()
    )
    summaries = points.groupBy("group").agg(F.array(*rows).alias("starts"))
    return _invert_covariance(
        summaries.select("group", F.inline("starts")), len(min_stddevs)
    )


def _run_concentration_step(
    points: DataFrame,
    prev_estimates: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit on the points nearest to ``prev_estimates``. The outermost selected ring gets a fractional weight."""
    n_dimensions = len(min_stddevs)
    fit_keys = ["group", "start"]
    pairs = list(combinations_with_replacement(range(n_dimensions), 2))
    moments = {f"m{i}": f"point[{i}]" for i in range(n_dimensions)}
    moments |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    ring = F.floor(
        F.log1p(squared_mahalanobis_distance(n_dimensions)) * _RINGS_PER_LOG_UNIT
    ).alias("ring")
    sums = (F.expr(f"sum({term}) AS {name}") for name, term in moments.items())
    rings = salted_lookup(points, prev_estimates, ["group"], "inner").groupBy(
        *fit_keys, ring
    )
    rings = rings.agg(F.count("*").alias("n"), F.max("log_det").alias("log_det"), *sums)

    fit_window = Window.partitionBy(*fit_keys)
    n = F.col("n")
    n_remaining = F.ceil(support * F.sum(n).over(fit_window)) - (
        F.sum(n).over(fit_window.orderBy("ring")) - n
    )
    weighted_rings = rings.withColumn(
        "share", F.greatest(F.least(n_remaining / n, F.lit(1.0)), F.lit(0.0))
    )
    means = (
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in moments
    )
    subsets = weighted_rings.groupBy(*fit_keys).agg(
        F.sum(n).alias("n_points"), F.max("log_det").alias("last_log_det"), *means
    )

    scale = _consistency_factor(support, n_dimensions)
    covariance = _build_covariance_matrix(
        {(i, j): f"{scale} * (m{i}_{j} - m{i} * m{j})" for i, j in pairs}, min_stddevs
    )
    center = _array_expr([f"m{i}" for i in range(n_dimensions)]).alias("center")
    return _invert_covariance(
        subsets.select(*fit_keys, "n_points", "last_log_det", center, covariance),
        n_dimensions,
    )


def _consistency_factor(support: float, n_dimensions: int) -> float:
    """Return the ratio of the full covariance of normal data to that of its innermost ``support`` fraction."""
    dof = n_dimensions + 2
    variance = 2 / (9 * dof)
    cube_root = (chi_squared_quantile(support, n_dimensions) / dof) ** (1 / 3)
    return support / _NORMAL.cdf((cube_root - 1 + variance) / variance**0.5)


def _array_expr(terms: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(terms)})")


def _build_covariance_matrix(
    upper: dict[tuple[int, int], str], min_stddevs: Sequence[float]
) -> Column:
    """Build a symmetric matrix from its ``upper`` triangle, adding the squared ``min_stddevs`` to the diagonal."""
    entries = [
        (
            f"{upper[i, i]} + pow({min_stddevs[i]}, 2)"
            if i == j
            else upper.get((min(i, j), max(i, j)), "0D")
        )
        for i, j in product(range(len(min_stddevs)), repeat=2)
    ]
    return _array_expr(entries).alias("covariance")


def _invert_covariance(estimates: DataFrame, size: int) -> DataFrame:
    """Add ``precision`` (inverse covariance) and ``log_det`` using the sweep operator, which yields the negated inverse."""
    swept = F.expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('matrix', covariance, 'log_det', 0D),
            (state, k) -> named_struct(
                'matrix', transform(state.matrix, (entry, at) -> CASE
                    WHEN at = k * {size} + k THEN -1 / entry
                    WHEN k IN (at div {size}, at % {size}) THEN entry / state.matrix[k * {size} + k]
                    ELSE entry - state.matrix[at - at % {size} + k] * state.matrix[k * {size} + at % {size}]
                                 / state.matrix[k * {size} + k]
                END),
                'log_det', state.log_det + ln(state.matrix[k * {size} + k])))""")
    inverted = estimates.select("*", F.inline(F.array(swept)))
    return inverted.withColumn(
        "precision", F.transform("matrix", lambda entry: -entry)
    ).drop("matrix")
