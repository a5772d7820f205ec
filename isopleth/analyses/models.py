"""Spark ML models that fill gaps in the source data, trained on all eligible rows."""

from __future__ import annotations

import sys
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    desc,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from isopleth.operators.cleaning import drop_missing
from isopleth.operators.countries import keep_countries
from isopleth.operators.enrich import add_debt_distress, add_population
from isopleth.operators.reshape import union_all
from isopleth.session import side_by_side
from isopleth.sources.adaptation import get_complete_scores
from isopleth.sources.debt import HIGH_RISK, LOW_RISK
from isopleth.sources.disasters import CLIMATE_HAZARDS, get_current_climate_events
from isopleth.storage.folders import stage

# Sector-level index members. The other three members are averages of these.
SECTORS = (
    "water",
    "food",
    "health",
    "ecosystems",
    "infrastructure",
    "habitat",
    "economic",
    "governance",
)


def cluster_peer_groups(
    index_scores: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster countries by sector scores and report each one's ``distance`` to its centroid."""
    points = stage(get_complete_scores(index_scores, SECTORS), "points")
    if points.isEmpty():
        clustered = _add_centroid_distance(points.withColumn("peer_group", lit(0)))
    else:
        vectors = points.withColumn("features", array_to_vector(array(*SECTORS)))
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, solver="row", maxIter=40, tol=2e-3)
        model = kmeans.setPredictionCol("peer_group").fit(vectors)
        clustered = _add_centroid_distance(model.transform(vectors).drop("features"))
        non_empty_ids = {i for i, size in enumerate(model.summary.clusterSizes) if size}
        for cluster_id in set(range(num_clusters)) - non_empty_ids:
            clustered = _add_centroid_distance(
                _reseed_empty_cluster(clustered, cluster_id)
            )
    return clustered.select("iso_code", "peer_group", "distance")


def predict_people_affected(
    disasters: DataFrame, indicators: DataFrame, since: int = 2020
) -> DataFrame:
    """Predict the number of people affected by each climate event from ``since`` onward.

    Trains a log-log linear regression on earlier events, with hazard, deaths, damage and
    population as features. If there is no training data, every ``estimate`` is zero.
    """
    numeric_cols = ["total_deaths", "damage_kusd", "population"]
    events = get_current_climate_events(
        disasters, "year", "iso_code", "total_affected", *numeric_cols[:2]
    )
    events = add_population(drop_missing(events, "year"), indicators).drop("iso_code")
    hazard_dummies = [
        (F.col("disaster_type") == name).cast("double") for name in CLIMATE_HAZARDS[1:]
    ]
    features = array(
        *hazard_dummies,
        *(col for name in numeric_cols for col in _build_log_features(name)),
    )
    examples = stage(events, "events").withColumns(
        {"features": array_to_vector(features), "label": log1p("total_affected")}
    )
    train_df = examples.where((F.col("year") < since) & (F.col("total_affected") >= 0))
    inference_df = examples.where(F.col("year") >= since)
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-6)
            .fit(train_df)
            .transform(inference_df)
        )
    estimate = least(greatest(expm1("prediction"), lit(0.0)), lit(sys.float_info.max))
    return predictions.select("record_id", "total_affected", estimate.alias("estimate"))


def debt_risk(
    index_scores: DataFrame,
    debt_grid: DataFrame,
    countries: DataFrame,
    num_folds: int = 4,
) -> DataFrame:
    """Predict each country's ``probability`` of high debt risk from vulnerability and readiness.

    Countries are hashed into folds by ISO code. Each fold is scored by a logistic regression
    trained on the other folds, so a country's own label never leaks into its prediction.
    """
    feature_cols = ["vulnerability", "readiness"]
    rating = F.col("debt_distress")
    scores = keep_countries(get_complete_scores(index_scores, feature_cols), countries)
    high_risk = when(rating.isin(*HIGH_RISK), True).when(rating.isin(*LOW_RISK), False)
    labelled = add_debt_distress(scores, debt_grid, countries).select(
        "iso_code",
        high_risk.alias("high_risk"),
        pmod(xxhash64("iso_code"), lit(num_folds)).alias("fold"),
        *feature_cols,
    )
    examples = stage(labelled, "ratings").withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    class_counts = (
        drop_missing(examples, "high_risk")
        .groupBy("fold", "high_risk")
        .count()
        .collect()
    )
    jobs = {}
    for fold in range(num_folds):
        high, low = (
            sum(
                n
                for row_fold, label, n in class_counts
                if row_fold != fold and label is target
            )
            for target in (True, False)
        )
        jobs[fold] = partial(_score_fold, examples, fold, high, low)
    with side_by_side(examples.sparkSession, jobs) as futures:
        return union_all(future.result() for future in futures.values())


def _add_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroids = clustered.groupBy("peer_group").agg(
        *(avg(s).alias(f"mean_{s}") for s in SECTORS)
    )
    distance = sqrt(sum((F.col(s) - F.col(f"mean_{s}")) ** 2 for s in SECTORS))
    joined = clustered.join(
        broadcast(centroids), "peer_group"
    )  # Only one row per cluster.
    return joined.select("iso_code", *SECTORS, "peer_group", distance.alias("distance"))


def _reseed_empty_cluster(clustered: DataFrame, cluster_id: int) -> DataFrame:
    """Reseed an empty k-means cluster with the point farthest from its assigned centroid."""
    farthest = clustered.orderBy(desc("distance"), "iso_code").first()
    is_farthest = array(*SECTORS) == lit([farthest[sector] for sector in SECTORS])
    peer_group = when(is_farthest, cluster_id).otherwise(F.col("peer_group"))
    return stage(clustered.withColumn("peer_group", peer_group), "points")


def _score_fold(examples: DataFrame, fold: int, high: int, low: int) -> DataFrame:
    """Score a held-out fold. ``high`` and ``low`` are the class counts in the other folds."""
    held_out = examples.where(F.col("fold") == fold)
    if high and low:
        train_df = drop_missing(examples.where(F.col("fold") != fold), "high_risk")
        labelled = train_df.withColumn("label", F.col("high_risk").cast("double"))
        held_out = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(labelled)
            .transform(held_out)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((high + 1) / (high + low + 2))
    return held_out.select("iso_code", "high_risk", probability.alias("probability"))


def _build_log_features(col_name: str) -> list[Column]:
    """Return log1p of a column and a validity flag, so missing values get their own weight."""
    is_valid = coalesce(F.col(col_name).between(0, 1e300), lit(False))
    return [when(is_valid, log1p(col_name)).otherwise(0.0), is_valid.cast("double")]
