-- Users who are behind the available episodes and added none in their season's latest window.
WITH windows AS (
  SELECT struct_pack(season_display_title, series_display_title, season_number) AS season,
    days_since_premiere AS latest, max(episodes_total_available) AS available
  FROM episode_availability
  WHERE try_cast(regexp_extract(episodes_intended_total, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) > 1
    AND days_since_premiere IS NOT NULL
  GROUP BY ALL
), last_two AS (
  SELECT *, lag(latest) OVER (PARTITION BY season ORDER BY latest) AS previous
  FROM windows
  QUALIFY latest = max(latest) OVER (PARTITION BY season)
), users AS (
  SELECT r.season, user_id, latest, available, count(DISTINCT episode) AS depth,
    count(DISTINCT episode) FILTER (days_since_premiere = previous) AS depth_before
  FROM engaged_rows r
  JOIN last_two w ON r.season IS NOT DISTINCT FROM w.season AND days_since_premiere IN (previous, latest)
  GROUP BY ALL
)
SELECT season.*, user_id, latest AS days_since_premiere, depth AS episodes_engaged, available - depth AS episodes_behind
FROM users
WHERE depth = depth_before AND depth < available
