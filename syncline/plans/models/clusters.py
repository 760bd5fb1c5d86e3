"""K-means clustering of origins by fetch failure rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import HTTP_FORBIDDEN, is_failed_call
from syncline.sources.folders import staged
from syncline.sources.schemas import FETCHES
from syncline.sources.tables import Workspace, cached

FEATURE_COLUMNS = ("no_answer_share", "forbidden_share", "error_share")
POINTS_PER_TASK = 1_000_000
MAX_ITERATIONS = 300
MAX_ATTEMPTS = 20

Centroid = tuple[float, ...]


def origin_health_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster origins by their rates of no-response, HTTP 403 and other fetch failures.

    Clusters are numbered by ascending total failure rate. Centroids are written to ``cluster_centres``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    status = F.col("status")
    failure_conditions = (
        status.isNull(),
        status == HTTP_FORBIDDEN,
        is_failed_call() & (status != HTTP_FORBIDDEN),
    )
    failure_rates = staged(
        workspace.read(FETCHES)
        .select("fetch_id", "origin", "status")
        .distinct()
        .groupBy("origin")
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(feature)
                for feature, condition in zip(
                    FEATURE_COLUMNS, failure_conditions, strict=True
                )
            )
        )
    )
    clustered = _assign_clusters(
        failure_rates, _fit_centroids(failure_rates, n_clusters)
    )
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_origins"),
        *(F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
    )
    workspace.write("cluster_centres", centroids)
    return clustered


def _fit_centroids(failure_rates: DataFrame, n_clusters: int) -> list[Centroid]:
    """Return k-means centroids with no empty cluster, or the distinct points if there are at most ``n_clusters``.

    The distinct points are partitioned and sorted by value, so seeded initialisation is deterministic.
    """
    points = failure_rates.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    n_points = points.count()
    if n_points <= n_clusters:
        return [
            tuple(point) for point in points.select(*FEATURE_COLUMNS).take(n_clusters)
        ]
    sorted_points = points.repartition(
        n_points // POINTS_PER_TASK + 2, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    with cached(
        VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(sorted_points)
    ) as vectors:
        for seed in range(MAX_ATTEMPTS):
            kmeans = KMeans(
                k=n_clusters,
                weightCol="weight",
                seed=seed,
                initSteps=2 + seed,
                maxIter=MAX_ITERATIONS,
                tol=1e-9,
            )
            model = kmeans.fit(vectors)
            if all(model.summary.clusterSizes):
                return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in all of {MAX_ATTEMPTS} attempts"
    )


def _assign_clusters(failure_rates: DataFrame, centroids: list[Centroid]) -> DataFrame:
    sorted_centroids = sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
    distances = F.array(
        *(
            sum(
                (F.col(feature) - value) ** 2
                for feature, value in zip(FEATURE_COLUMNS, centroid, strict=True)
            )
            for centroid in sorted_centroids
        )
    ).cast("array<double>")
    return failure_rates.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
