"""Cluster users into segments, such as samplers and completers, by viewing breadth, depth and finish rate."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import build_episode_bitsets
from watchthrough.functions.measures import is_finished
from watchthrough.functions.relational import collapse_identical_viewers
from watchthrough.operators.engagement import filter_engaged_episodes
from watchthrough.params import Params
from watchthrough.schema import SEASON_KEY
from watchthrough.sources.workspace import cached, materialize

_FEATURE_EXPRESSIONS = ("ln(seasons_started)", "ln(mean_depth)", "finish_share")


def build_viewer_features(engagement: DataFrame, params: Params) -> DataFrame:
    """Compute each user's seasons started, mean engaged episodes per season, and share of those episodes finished."""
    finished = is_finished(params.finish_pct_threshold)
    user_seasons = (
        build_episode_bitsets(
            filter_engaged_episodes(engagement, params),
            ["user_id", *SEASON_KEY],
            finished=finished,
        )
        .repartition("user_id")
        .groupBy("user_id", *SEASON_KEY)
        .agg(
            F.sum(F.bit_count("bits")).alias("engaged"),
            F.sum(F.bit_count("finished")).alias("finished"),
        )
    )
    return user_seasons.groupBy("user_id").agg(
        F.count("*").alias("seasons_started"),
        F.avg("engaged").alias("mean_depth"),
        (F.sum("finished") / F.sum("engaged")).alias("finish_share"),
    )


def cluster_viewers(
    engagement: DataFrame, params: Params, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Add a k-means ``segment`` to each user's features, fitted with log breadth and depth and all features standardised.

    Users with identical features are fitted as one weighted point. A single fit can converge to a
    local minimum, so the lowest-cost model from ``num_inits`` initialisations is used.
    """
    features = materialize(build_viewer_features(engagement, params), "habits")
    feature_stats = features.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRESSIONS)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return features.withColumn("segment", F.lit(0).cast("long"))
    scaled_cols = [
        (F.expr(expr) - mean) / (stddev or 1.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    ]
    feature_vector = array_to_vector(F.array(*scaled_cols))
    kmeans = KMeans(
        k=num_segments,
        maxIter=100,
        tol=0.01,
        weightCol="viewers",
        predictionCol="segment",
    )
    with cached(
        collapse_identical_viewers(features).withColumn("features", feature_vector)
    ) as training_data, ThreadPoolExecutor() as pool:
        models = list(
            pool.map(
                lambda seed: kmeans.fit(training_data, {kmeans.seed: seed}),
                range(num_inits),
            )
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features.withColumn("features", feature_vector)).select(
        *features.columns, F.col("segment").cast("long")
    )
