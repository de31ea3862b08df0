-- The rows of every window that should have closed by the run date, against those of earlier windows.
WITH listed AS (
  SELECT struct_pack(season_display_title, series_display_title, season_number) AS season,
    min(series_premiere_dt) AS premiere
  FROM seasons
  GROUP BY ALL
), due AS (
  SELECT season, days::BIGINT AS days_since_premiere, premiere + days AS due_on
  FROM listed, unnest([7, 14, 21, 28, 42, 56, 70, 91]) w(days), settings
  WHERE premiere >= cutoff AND premiere + days - 1 < run_day
), delivered AS (
  SELECT d.*, count(r.days_since_premiere) AS source_rows
  FROM due d
  LEFT JOIN recent_rows r ON d.season IS NOT DISTINCT FROM r.season AND d.days_since_premiere = r.days_since_premiere
  GROUP BY ALL
)
SELECT season.*, days_since_premiere, due_on, source_rows,
  max(source_rows) OVER (PARTITION BY season ORDER BY days_since_premiere) - source_rows AS rows_short,
  CASE WHEN source_rows = 0 THEN 'missing' WHEN rows_short > 0 THEN 'short' ELSE 'delivered' END AS status
FROM delivered
UNION ALL
SELECT season_display_title, series_display_title, season_number, days_since_premiere, NULL, count(*), NULL,
  'unknown_season'
FROM recent_rows r ANTI JOIN listed l ON r.season IS NOT DISTINCT FROM l.season
GROUP BY season_display_title, series_display_title, season_number, days_since_premiere
