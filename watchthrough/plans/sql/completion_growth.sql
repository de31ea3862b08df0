-- Starters and completers per window, against the previous and the latest window.
WITH windows AS (
  SELECT season, days_since_premiere, count(*) AS starters, count(*) FILTER (depth >= total) AS completers
  FROM (
    SELECT season, days_since_premiere, user_id, total, count(DISTINCT episode) AS depth FROM sized_rows GROUP BY ALL
  )
  GROUP BY ALL
)
SELECT season.*, days_since_premiere, starters, completers, completers / starters AS completion_rate,
  lag(days_since_premiere) OVER by_age AS previous_days,
  starters - lag(starters) OVER by_age AS added_starters,
  completers - lag(completers) OVER by_age AS added_completers,
  completers / nullif(arg_max(completers, days_since_premiere) OVER (PARTITION BY season), 0) AS share_of_latest
FROM windows
WINDOW by_age AS (PARTITION BY season ORDER BY days_since_premiere)
