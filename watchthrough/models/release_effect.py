"""Estimate the effect of weekly versus binge release on season completion.

Each starter of a season is one observation in a linear probability model. Three specifications are
fitted: no controls, genre and season length controls, and those controls plus user fixed effects,
which account for viewer self-selection. The release model is assigned per season, so standard
errors are clustered by season.

The estimate is observational. It cannot control for unobserved confounders, such as stronger
shows being selected for weekly release.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.bitsets import count_distinct_episodes
from watchthrough.functions.regression import (
    TreatmentEffect,
    compute_gram_matrix,
    fit_treatment_effect,
)
from watchthrough.functions.release import (
    BINGE,
    WEEKLY,
    initial_drop,
    intended_total,
    is_series,
)
from watchthrough.operators.availability import (
    AVAILABLE,
    ADJUSTED_TOTAL,
    compute_availability_with_labels,
)
from watchthrough.operators.engagement import filter_engaged_episodes
from watchthrough.params import Params
from watchthrough.schema import DAYS_SINCE_PREMIERE, SEASON_KEY
from watchthrough.sources.workspace import materialize

_Z_SCORE_95 = 1.96


def estimate_release_model_effect(
    engagement: DataFrame,
    params: Params,
    age_days: int = 91,
    released_by_days: int = 70,
) -> DataFrame:
    """Estimate the effect on completion rate at ``age_days``, with a 95% confidence interval, per set of controls.

    Only seasons fully released by ``released_by_days`` are compared, so that viewers had time to
    complete weekly ones. The result also counts the weekly and binge seasons excluded by this rule, their
    age or ambiguous metadata. The effect is null when the treatment is collinear with the controls.
    """
    seasons = materialize(
        _select_comparable_seasons(
            engagement.where(F.col(DAYS_SINCE_PREMIERE) == released_by_days), params
        ),
        "seasons",
    )
    genres = sorted(row.genre for row in seasons.select("genre").distinct().collect())
    genre_index = (
        F.array_position(F.lit(genres).cast("array<string>"), F.col("genre")).cast(
            "int"
        )
        - 1
    )
    engaged_at_age = filter_engaged_episodes(
        engagement.where(F.col(DAYS_SINCE_PREMIERE) == age_days), params
    )
    starters = count_distinct_episodes(engaged_at_age, ["user_id", *SEASON_KEY])
    starters = starters.join(
        seasons.withColumn("category_number", genre_index), list(SEASON_KEY)
    )

    base_variables = {
        "completed": F.col("depth") >= F.col(ADJUSTED_TOTAL),
        "weekly": F.col("weekly"),
        "constant": F.lit(1),
    }
    variables = base_variables | {"log_length": F.log(ADJUSTED_TOTAL)}
    numeric_cols = [
        value.cast("double").alias(name) for name, value in variables.items()
    ]
    observations = materialize(
        starters.select("user_id", *SEASON_KEY, "category_number", *numeric_cols),
        "observations",
    )

    pooled_gram, within_user_gram = _compute_cross_products(
        observations, list(variables), len(genres)
    )
    all_variables = [*variables, *range(len(genres))]
    effects = {
        "nothing": fit_treatment_effect(pooled_gram, *base_variables),
        "genre, length": fit_treatment_effect(pooled_gram, *all_variables),
        "genre, length, viewer": fit_treatment_effect(
            within_user_gram, *all_variables, within=Window.partitionBy("user_id")
        ),
    }
    return _with_confidence_intervals(observations, effects).withColumns(
        _count_exclusions(engagement, observations)
    )


def _select_comparable_seasons(engagement: DataFrame, params: Params) -> DataFrame:
    """Return fully released series seasons whose rows identify them as either weekly or binge, but not both."""
    is_weekly = (F.col("release_model") == WEEKLY) & (initial_drop() < intended_total())
    is_binge = (F.col("release_model") == BINGE) & (initial_drop() == intended_total())
    return (
        compute_availability_with_labels(engagement, params, ("genre",))
        .where(is_series() & (is_weekly | is_binge))
        .groupBy(*SEASON_KEY)
        .agg(
            F.bool_or(is_weekly).alias("weekly"),
            F.bool_or(is_binge).alias("at_once"),
            F.max(ADJUSTED_TOTAL).alias(ADJUSTED_TOTAL),
            F.max(AVAILABLE).alias(AVAILABLE),
            F.expr("coalesce(lower(trim(min(array_min(labels.genre)))), '') AS genre"),
        )
        .where(
            (F.col("weekly") != F.col("at_once"))
            & (F.col(AVAILABLE) == F.col(ADJUSTED_TOTAL))
        )
    )


def _compute_cross_products(
    observations: DataFrame, variables: list[str], num_genres: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the pooled and within-user (demeaned) Gram matrices of the variables and all genre indicators."""
    design_rows = observations.selectExpr(
        "*", "array(category_number) AS category", "array(1D) AS amount"
    )
    scaled_user_sums = observations.groupBy("user_id").agg(
        *(F.expr(f"sum({name}) / sqrt(count(*)) AS {name}") for name in variables),
        F.collect_list("category_number").alias("category"),
        F.expr("array_repeat(1 / sqrt(count(*)), int(count(*))) AS amount"),
    )
    pooled_gram = compute_gram_matrix(design_rows, variables, num_genres)
    between_user_gram = compute_gram_matrix(scaled_user_sums, variables, num_genres)
    return pooled_gram, (pooled_gram - between_user_gram).mask(
        np.isclose(pooled_gram, between_user_gram, rtol=1e-12, atol=0), 0.0
    )


def _count_exclusions(
    engagement: DataFrame, observations: DataFrame
) -> dict[str, Column]:
    """Count watched seasons excluded from the comparison. A season with both release models counts as weekly."""
    series = engagement.where(
        is_series() & F.col("release_model").isin(WEEKLY, BINGE)
    ).dropna(subset=list(SEASON_KEY))
    all_seasons = series.groupBy(*SEASON_KEY).agg(
        F.bool_or(F.col("release_model") == WEEKLY).alias("weekly")
    )
    included_seasons = observations.select(*SEASON_KEY).distinct()
    counts = dict(
        all_seasons.join(included_seasons, list(SEASON_KEY), "left_anti")
        .groupBy("weekly")
        .count()
        .collect()
    )
    is_weekly_by_col = {
        "excluded_weekly_seasons": True,
        "excluded_binge_seasons": False,
    }
    return {
        name: F.lit(counts.get(is_weekly, 0)).cast("long")
        for name, is_weekly in is_weekly_by_col.items()
    }


def _with_confidence_intervals(
    observations: DataFrame, effects: dict[str, TreatmentEffect]
) -> DataFrame:
    """Return one row per effect with its season-clustered standard error and 95% confidence interval."""
    influences = observations.withColumn(
        "influence", F.array(*(effect.influence for effect in effects.values()))
    )
    seasons = influences.groupBy(*SEASON_KEY, "weekly").agg(
        F.count("*").alias("starters"),
        F.array(
            *(F.sum(F.col("influence")[index]) for index in range(len(effects)))
        ).alias("influence"),
    )
    estimates = [
        F.struct(
            F.lit(label).alias("allowing_for"),
            effect.value.alias("effect"),
            F.expr(
                f"sqrt(sum(pow(influence[{index}], 2)) * try_divide(count(*), count(*) - 1)) AS standard_error"
            ),
        )
        for index, (label, effect) in enumerate(effects.items())
    ]
    totals = seasons.agg(
        F.array(*estimates).alias("estimates"),
        F.expr("count_if(weekly = 1) AS weekly_seasons"),
        F.expr("count_if(weekly = 0) AS binge_seasons"),
        F.expr("coalesce(sum(starters), 0) AS starters"),
    )
    return totals.select("*", F.inline("estimates")).selectExpr(
        "allowing_for",
        "effect",
        "standard_error",
        f"effect - {_Z_SCORE_95} * standard_error AS ci_low",
        f"effect + {_Z_SCORE_95} * standard_error AS ci_high",
        "weekly_seasons",
        "binge_seasons",
        "starters",
    )
