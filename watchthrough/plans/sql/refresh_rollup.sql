-- Older premieres as the earlier refresh left them, and the lookback range from the corrected source.
WITH earlier_settings AS (SELECT * REPLACE (DATE '2023-11-02' AS cutoff) FROM settings)
SELECT * FROM (
  WITH settings AS (SELECT * FROM earlier_settings),
    source_rows AS (SELECT * FROM episode_engagement WHERE cohort_window_end_dt < DATE '2024-02-15')
  SELECT * FROM {completion_rollup} WHERE premiere_date < DATE '2024-01-01'
)
UNION ALL
SELECT * FROM incremental_rollup_update
