"""Title recommendations using item-based collaborative filtering.

A title's nearest neighbours are the titles that the largest share of its audience also started.
Users are weighted by the inverse of their title count so that shared accounts don't dominate.
A candidate's score is the sum of those shares over the user's history, and short lists are padded
with popular titles. Compute and memory per user are independent of catalogue size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.cooccurrence import count_co_occurrences
from watchthrough.functions.skew import salted_join
from watchthrough.session import compute_task_count
from watchthrough.sources.workspace import materialize

DEFAULT_NEIGHBOURS = 40

# Weights are fixed-point integers (millionths of a user), so sums don't depend on aggregation order.
_USER_WEIGHT = 1_000_000


def recommend(
    histories: DataFrame, top_k: int = 10, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return each user's ``top_k`` titles not already in their ``titles``. Other columns pass through unused."""
    users = materialize(
        histories.withColumn("items", F.transform("titles", lambda t: F.xxhash64(t))),
        "histories",
    )
    audience_sizes = (
        users.select(F.explode("titles").alias("season_display_title"))
        .groupBy("season_display_title")
        .count()
    )
    catalogue = materialize(
        audience_sizes.withColumn("candidate", F.xxhash64("season_display_title")),
        "titles",
    )

    user_items = users.select("user_id", F.explode("items").alias("item"))
    neighbours = materialize(_find_similar_titles(users, num_neighbours), "nearest")
    neighbour_candidates = salted_join(
        user_items, neighbours, "item", "user_id"
    ).select("user_id", "offers")
    candidates = neighbour_candidates.union(
        _build_fallbacks_and_exclusions(users, catalogue, top_k)
    )
    # Candidate arrays compress well, so shuffle size understates the row count after exploding them.
    estimated_rows = (
        users.agg(
            F.sum(F.size("items").cast("long") * (num_neighbours + 2) + top_k)
        ).first()[0]
        or 0
    )
    scored = (
        candidates.repartition(
            compute_task_count(users.sparkSession, estimated_rows), "user_id"
        )
        .select("user_id", F.inline("offers"))
        .groupBy("user_id", "candidate")
        .agg(
            F.round(F.sum("share"), 12).alias("score"),
            F.min("popularity").alias("popularity"),
        )
        .filter("score >= 0")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), F.asc_nulls_last("popularity"), "candidate"
    )
    top_candidates = scored.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_k)
    passthrough_cols = histories.drop("titles").columns
    recommendations = salted_join(
        top_candidates.join(users.select(passthrough_cols), "user_id"),
        catalogue,
        "candidate",
        "user_id",
        size="count",
    )
    return recommendations.selectExpr(
        *passthrough_cols,
        "bigint(place) AS recommendation_rank",
        "season_display_title",
        "score",
    )


def hold_out_one(histories: DataFrame, min_titles: int = 3) -> DataFrame:
    """Move one of the sorted ``titles``, chosen by user id, to ``held_out`` for users with at least ``min_titles``."""
    title_count = F.size("titles")
    held_out_title = F.when(
        title_count >= min_titles,
        F.get("titles", F.pmod("user_id", title_count).cast("int")),
    )
    return histories.withColumn("held_out", held_out_title).withColumn(
        "titles", F.array_except("titles", F.array("held_out"))
    )


def evaluate_recommendations(histories: DataFrame, top_k: int = 10) -> DataFrame:
    """Run a leave-one-out evaluation, flagging recommendations that match the held-out title."""
    is_held_out = F.col("held_out").eqNullSafe(F.col("season_display_title"))
    return (
        recommend(hold_out_one(histories), top_k)
        .withColumn("is_held_out", is_held_out)
        .drop("held_out")
    )


def _find_similar_titles(users: DataFrame, num_neighbours: int) -> DataFrame:
    """Return each ``item``'s nearest neighbours and their weighted shares of its audience as ``offers``."""
    weighted_histories = users.filter("size(items) > 0").select(
        "items", F.ceil(_USER_WEIGHT / F.size("items")).alias("viewers")
    )
    pairs = count_co_occurrences(weighted_histories, "items", []).toDF(
        "item", "candidate", "weight"
    )
    # A title's self-pair holds its total audience weight and ranks first.
    is_other_title = F.col("item") != F.col("candidate")
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(
            F.desc("weight"), is_other_title, "candidate"
        )
    )
    share = F.col("weight") / F.max("weight").over(Window.partitionBy("item"))
    neighbours = (
        pairs.withColumn("place", rank)
        .filter(F.col("place") <= num_neighbours + 1)
        .withColumn("share", share)
    )
    candidate_struct = F.struct(
        "candidate", "share", F.lit(None).cast("int").alias("popularity")
    )
    return (
        neighbours.filter(is_other_title)
        .groupBy("item")
        .agg(F.collect_list(candidate_struct).alias("offers"))
    )


def _build_fallbacks_and_exclusions(
    users: DataFrame, catalogue: DataFrame, top_k: int
) -> DataFrame:
    """Return enough popular titles for ``top_k`` unseen ones per user, and exclude watched titles with a -inf share."""
    max_history_size = users.agg(F.max(F.size("items"))).first()[0] or 0
    popular_rows = (
        catalogue.orderBy(F.desc("count"), "season_display_title")
        .select("candidate")
        .take(max_history_size + top_k)
    )
    popular_items = F.expr(
        f"CAST(array({', '.join(f'{row.candidate}L' for row in popular_rows)}) AS array<long>)"
    )
    fallbacks = F.transform(
        F.slice(popular_items, 1, F.size("items") + top_k),
        lambda item, rank: F.struct(item, F.lit(0.0), rank),
    )
    exclusions = F.transform(
        "items", lambda item: F.struct(item, F.lit(float("-inf")), F.lit(0))
    )
    candidates_schema = "array<struct<candidate: long, share: double, popularity: int>>"
    return users.select(
        "user_id",
        F.concat(
            fallbacks.cast(candidates_schema), exclusions.cast(candidates_schema)
        ).alias("offers"),
    )
