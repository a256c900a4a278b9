"""Grouping airports by the shape of their daily demand, to find those that peak together."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.functions.clock import hour_of_day
from jetwake.functions.labels import all_airports_known
from jetwake.sources.scratch import materialize_with_metrics

_HOURS = range(24)
_SEEDS = range(10)

# K-means seeds itself partition by partition. A fixed layout makes the groups independent of the cluster's size.
_NUM_PARTITIONS = 4


def cluster_airports(
    flights: DataFrame, clusters: int = 6, min_departures: int = 10
) -> DataFrame:
    """Each airport's ``cluster`` by its shares of departures per UTC hour, and its ``distance`` from that mean."""
    shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    profiles, different = materialize_with_metrics(
        flights.filter(all_airports_known("origin"))
        .selectExpr("origin AS airport", f"{hour_of_day('firstseen')} AS hour")
        .groupBy("airport")
        .agg(*exprs("count(*) AS departures", f"array({shares}) AS profile"))
        .filter(f"departures >= {min_departures}"),
        "count(DISTINCT profile)",
    )
    if different < 2:
        return profiles.selectExpr(
            "airport", "departures", "0 AS cluster", "0D AS distance"
        )

    vectors = profiles.withColumn("features", array_to_vector("profile"))
    assigned = _fit_kmeans(vectors, min(clusters, different)).transform(vectors)
    means = f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    squares = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    return assigned.join(
        assigned.groupBy("cluster").agg(expr(f"{means} AS centre")), "cluster"
    ).selectExpr(
        "airport",
        "departures",
        "cluster",
        f"sqrt(aggregate({squares}, 0D, (total, it) -> total + it)) AS distance",
    )


def _fit_kmeans(vectors: DataFrame, clusters: int) -> KMeansModel:
    """K-means until nothing moves, from another start in the rare case that it leaves a cluster empty."""
    vectors = vectors.repartition(_NUM_PARTITIONS, "airport").sortWithinPartitions(
        "airport"
    )
    for seed in _SEEDS:
        model = KMeans(
            k=clusters,
            seed=seed,
            maxIter=200,
            tol=0,
            solver="row",
            predictionCol="cluster",
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model
