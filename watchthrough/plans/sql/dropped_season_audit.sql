-- Rows and users per season and reason for being left out.
SELECT season.*,
  CASE
    WHEN season_display_title IS NULL OR series_display_title IS NULL THEN 'missing_title'
    WHEN is_movie THEN NULL
    WHEN intended_total IS NULL OR intended_total <= 1 THEN 'unusable_total'
    WHEN season_number IS NULL THEN 'missing_season_number'
    WHEN release_model = 'Binge' AND initial_drop < 1 AND NOT is_exempt THEN 'empty_drop'
  END AS reason,
  count(*) AS source_rows, count(DISTINCT user_id) AS users
FROM recent_rows
WHERE reason IS NOT NULL
GROUP BY season, reason
