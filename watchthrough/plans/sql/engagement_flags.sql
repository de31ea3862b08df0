-- Each row as engaged and as finished.
SELECT season.*, days_since_premiere, cohort_week, viewer.*, episode_number,
  engaged::BIGINT AS ep_threshold_met, finished::BIGINT AS ep_pct_threshold_met
FROM recent_rows
