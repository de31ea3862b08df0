-- Rollup cells that are published twice, name no episode, or have counts that look impossible.
WITH cells AS (
  SELECT season_label, series_name, season_number, cohort_days_since_premiere, platform_group, plan_tier,
    threshold_episode_n, count(*) AS copies, count(episode_number) AS named,
    max(cnt_users_episode_pct_threshold - cnt_users_any_ep_time_threshold) AS excess,
    max(cnt_users_all_eps_1_to_n_time) AS sequential
  FROM completion_rollup
  GROUP BY ALL
), compared AS (
  SELECT *, lag(sequential) OVER (
    PARTITION BY season_label, series_name, season_number, cohort_days_since_premiere, platform_group, plan_tier
    ORDER BY threshold_episode_n
  ) AS sequential_before
  FROM cells
)
SELECT season_label, series_name, season_number, cohort_days_since_premiere, count(*) AS cells,
  count(*) FILTER (copies > 1) AS repeated_cells,
  count(*) FILTER (named = 0) AS unnamed_cells,
  count(*) FILTER (excess > 0) AS overfinished_cells,
  count(*) FILTER (sequential > sequential_before) AS rising_cells
FROM compared
GROUP BY ALL
