-- Rows with each fault, per season.
SELECT season.*, count(*) AS total_rows,
  count(*) FILTER (no_key OR no_number OR no_total OR no_minutes OR no_basis) AS rejected_rows,
  count(*) FILTER (no_key) AS missing_key, count(*) FILTER (no_number) AS bad_episode_number,
  count(*) FILTER (no_total) AS bad_total, count(*) FILTER (no_minutes) AS bad_minutes,
  count(*) FILTER (no_basis) AS no_finish_basis
FROM (
  SELECT season,
    season_display_title IS NULL OR series_display_title IS NULL OR series_premiere_dt IS NULL
      OR days_since_premiere IS NULL OR cohort_window_end_dt IS NULL OR user_id IS NULL AS no_key,
    episode IS NULL AS no_number,
    intended_total IS NULL AND NOT is_movie AS no_total,
    minutes IS NULL OR minutes < 0 AS no_minutes,
    runtime IS NULL AND ifnull(episode_watch_75pct_flag, -1) NOT IN (0, 1) AS no_basis
  FROM parsed_rows
)
GROUP BY season
