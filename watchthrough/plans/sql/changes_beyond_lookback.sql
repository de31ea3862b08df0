-- Corrections whose premiere has left the lookback by the first run that sees them.
SELECT season_display_title, series_display_title, season_number, lookback_days, count(*) AS changes,
  count(*) FILTER (series_premiere_dt < first_run - lookback_days::INTEGER) AS missed_changes,
  missed_changes / changes AS missed_share, max(first_run - series_premiere_dt) AS lookback_needed
FROM (
  SELECT DISTINCT *, received_at::DATE + 1 AS first_run FROM engagement_changes WHERE series_premiere_dt IS NOT NULL
),
  unnest([35, 70, 105, 140]::BIGINT[]) l(lookback_days)
GROUP BY 1, 2, 3, 4
