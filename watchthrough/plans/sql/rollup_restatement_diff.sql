-- The counts that differ between the rollups of the original and the corrected source.
WITH sides AS (
  SELECT *, false AS restated FROM completion_rollup UNION ALL SELECT *, true FROM incremental_rollup_update
), cells AS (
  SELECT season_label, series_name, season_number, cohort_days_since_premiere, platform_group, plan_tier,
    threshold_episode_n, metric, max(users) FILTER (NOT restated) AS count_before,
    max(users) FILTER (restated) AS count_after
  FROM (UNPIVOT sides ON COLUMNS('^cnt_users_') INTO NAME metric VALUE users)
  GROUP BY ALL
)
SELECT *, ifnull(count_after, 0) - ifnull(count_before, 0) AS difference
FROM cells
WHERE count_before IS DISTINCT FROM count_after
