"""Analyses for tuning the rollup's thresholds and title lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.measures import (
    WATCH_MINUTES_COL,
    PLATFORM_FLAG_COL,
    PLATFORM_FLAG_PERCENT,
    has_finite_runtime,
    has_runtime,
    is_engaged,
    is_finished,
    watch_minutes_or_null,
    watch_share,
)
from watchthrough.functions.relational import aggregate_by, sum_if
from watchthrough.functions.release import (
    initial_drop,
    intended_total,
    is_title_in,
    is_series,
    is_split_binge,
)
from watchthrough.operators.availability import ADJUSTED_TOTAL, with_season_length
from watchthrough.operators.profiles import count_depth_patterns
from watchthrough.params import Params
from watchthrough.schema import (
    DAYS_SINCE_PREMIERE,
    SEASON_KEY,
    SEGMENT_KEY,
    VIEWER_COLUMNS,
)

SHARE_PERCENTILES = (10, 25, 50, 90)
_QUANTILE_ACCURACY = 1_000


def threshold_sensitivity(
    engagement_df: DataFrame,
    params: Params,
    minute_thresholds: Sequence[int] = (1, 2, 5, 10),
    percent_thresholds: Sequence[int] = (50, 75, 90),
) -> DataFrame:
    """Count starters, completers and finishers for every threshold combination in a single pass.

    ``finishing_completers`` counts completers whose engaged rows are all finished.
    """
    flagged_df = engagement_df.withColumns(
        {"minutes": watch_minutes_or_null()}
        | {f"engaged_{minutes}": is_engaged(minutes) for minutes in minute_thresholds}
        | {
            f"finished_{percent}": is_finished(percent).eqNullSafe(True)
            for percent in percent_thresholds
        }
    )
    outcome_exprs = {
        f"depth_{minutes}": f"count_if(engaged_{minutes})"
        for minutes in minute_thresholds
    }
    outcome_exprs |= {
        f"finisher_{percent}": f"bool_or(finished_{percent})"
        for percent in percent_thresholds
    }
    scenarios = []
    for minutes in minute_thresholds:
        for percent in percent_thresholds:
            # The max unfinished watch time works for all minute thresholds, avoiding a per-viewer counter for each pair.
            max_unfinished_minutes = f"max(if(finished_{percent}, NULL, minutes))"
            outcome_exprs[f"gave_up_{minutes}_{percent}"] = (
                f"coalesce({max_unfinished_minutes} >= {minutes:d}, false)"
            )
            scenarios.append(
                f"{minutes}L, {percent}L, depth_{minutes}, finisher_{percent}, gave_up_{minutes}_{percent}"
            )
    aggregates = (
        F.expr(f"{sql_expr} AS {name}") for name, sql_expr in outcome_exprs.items()
    )
    viewers_df = aggregate_by(
        flagged_df, [*VIEWER_COLUMNS, *SEASON_KEY, DAYS_SINCE_PREMIERE], *aggregates
    )
    outcome_counts_df = viewers_df.groupBy(
        *SEASON_KEY, DAYS_SINCE_PREMIERE, *outcome_exprs
    ).agg(F.count("*").alias("viewers"))

    threshold_cols = ["min_threshold_mins", "finish_pct_threshold"]
    stack_expr = F.expr(f"stack({len(scenarios)}, {', '.join(scenarios)})")
    is_completer = F.col("depth") == F.col(ADJUSTED_TOTAL)
    return (
        with_season_length(outcome_counts_df, engagement_df, params)
        .select(
            *SEASON_KEY,
            DAYS_SINCE_PREMIERE,
            ADJUSTED_TOTAL,
            "viewers",
            stack_expr.alias(*threshold_cols, "depth", "finisher", "gave_up"),
        )
        .groupBy(*SEASON_KEY, DAYS_SINCE_PREMIERE, *threshold_cols)
        .agg(
            sum_if(F.col("depth") > 0, "viewers").alias("starters"),
            sum_if(is_completer, "viewers").alias("completers"),
            sum_if(F.col("finisher"), "viewers").alias("finishers"),
            sum_if(is_completer & ~F.col("gave_up"), "viewers").alias(
                "finishing_completers"
            ),
        )
    )


def binge_cap_impact(engagement_df: DataFrame, params: Params) -> DataFrame:
    """Compare capped and uncapped completion of split binge releases to help decide which titles to exempt."""
    split_binge_df = engagement_df.filter(is_split_binge() & is_series()).withColumns(
        {"initial_drop": initial_drop(), "intended_total": intended_total()}
    )
    release_keys = [*SEASON_KEY, DAYS_SINCE_PREMIERE, "initial_drop", "intended_total"]
    depth = F.col("engaged_rows")
    is_starter = depth > 0
    return (
        count_depth_patterns(split_binge_df, params, [*release_keys, *SEGMENT_KEY])
        .groupBy(
            *release_keys, is_title_in(params.no_binge_cap_titles).alias("is_exempt")
        )
        .agg(
            sum_if(is_starter, "viewers").alias("starters"),
            sum_if(is_starter & (depth == F.col("initial_drop")), "viewers").alias(
                "capped_completers"
            ),
            sum_if(is_starter & (depth > F.col("initial_drop")), "viewers").alias(
                "beyond_cap"
            ),
            sum_if(depth == F.col("intended_total"), "viewers").alias(
                "uncapped_completers"
            ),
        )
    )


def measure_finish_flag_agreement(engagement_df: DataFrame) -> DataFrame:
    """Measure how often a platform's finish flag is used as a fallback and how well it agrees with watch share."""
    is_comparable = (
        has_runtime()
        & watch_minutes_or_null().isNotNull()
        & F.col(PLATFORM_FLAG_COL).isin(0, 1)
    )
    flagged_df = engagement_df.withColumns(
        {
            "measured": F.when(is_comparable, is_finished(PLATFORM_FLAG_PERCENT)),
            "marked": F.col(PLATFORM_FLAG_COL) == 1,
        }
    )
    measured_flag = F.col("measured")
    platform_flag = F.col("marked")
    return flagged_df.groupBy(*SEASON_KEY, "platform_group").agg(
        F.count_if(~has_runtime()).alias("fallback_rows"),
        F.count_if(measured_flag & platform_flag).alias("both_finished"),
        F.count_if(measured_flag & ~platform_flag).alias("measured_only"),
        F.count_if(~measured_flag & platform_flag).alias("flag_only"),
        F.count_if(~measured_flag & ~platform_flag).alias("neither_finished"),
        F.try_divide(
            F.count_if(measured_flag == platform_flag), F.count(measured_flag)
        ).alias("agreement_rate"),
    )


def approx_watch_share_quantiles(engagement_df: DataFrame) -> DataFrame:
    """Estimate watch share percentiles per episode and window, with a rank error of at most 0.1%."""
    valid_df = engagement_df.filter(
        (F.col(WATCH_MINUTES_COL) >= 0)
        & (F.col(WATCH_MINUTES_COL) < float("inf"))
        & has_finite_runtime()
    )
    group_keys = [*SEASON_KEY, "episode_number", DAYS_SINCE_PREMIERE]
    probabilities = [percentile / 100 for percentile in SHARE_PERCENTILES]
    # With many sketches Spark falls back to sort-based aggregation; a leading hash avoids most string comparisons.
    quantiles_df = valid_df.groupBy(F.xxhash64(*group_keys), *group_keys).agg(
        F.count("*").alias("source_rows"),
        F.percentile_approx(watch_share(), probabilities, _QUANTILE_ACCURACY).alias(
            "shares"
        ),
    )
    share_cols = [
        F.col("shares")[index].alias(f"share_p{percentile}")
        for index, percentile in enumerate(SHARE_PERCENTILES)
    ]
    return quantiles_df.select(*group_keys, "source_rows", *share_cols)
