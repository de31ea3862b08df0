-- Engaged viewing in windows that end before the episode's release.
SELECT season.*, episode_number, days_since_premiere, count(*) AS early_rows, count(DISTINCT user_id) AS early_users,
  max(released_on - cohort_window_end_dt) AS max_days_early
FROM recent_rows
WHERE engaged AND cohort_window_end_dt < released_on
GROUP BY ALL
