"""Clustering of accounts by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.operators.positions import is_sell
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.workspace import checkpoint, run_concurrently

FEATURE_COLUMNS = ("log_trades", "log_mean_value", "sell_share", "prior_share")


def trading_profiles(trades_df: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute each account's log trade count, log mean value, sell share and prior-year share."""
    count = F.count("*")
    turnover = F.sum(F.col("price") * F.col("quantity")).cast("double")
    return trades_df.groupBy("account_id").agg(
        F.log(count).alias("log_trades"),
        F.log(turnover / count).alias("log_mean_value"),
        (F.count_if(is_sell()) / count).alias("sell_share"),
        (F.count_if(F.col("trade_date") < F.lit(policy.year_start)) / count).alias(
            "prior_share"
        ),
    )


def _standardise_features(profiles_df: DataFrame) -> list[Column] | None:
    """Scale non-constant features to zero mean and unit variance; return None if none vary."""
    stats = profiles_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    non_constant = {
        name: stat
        for name, stat in zip(FEATURE_COLUMNS, stats)
        if (stat[1] or 0) > 1e-12
    }
    return [
        (F.col(name) - mean) / stddev for name, (mean, stddev) in non_constant.items()
    ] or None


def cluster_investors(
    profiles_df: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster_no`` to each profile by running k-means on the standardised features.

    Keeps the run with the lowest training cost. Clusters are numbered from least to most active.
    """
    profiles_df = checkpoint(profiles_df)
    features = _standardise_features(profiles_df)
    if features is None:
        return profiles_df.withColumn("cluster_no", F.lit(0))

    features_df = profiles_df.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    fit_tasks = (
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit, features_df
        )
        for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(profiles_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles_df.withColumn("cluster_no", nearest_cluster.cast("int"))
