-- Users by depth in a season, and those who engaged with the next.
WITH depths AS (
  SELECT series_display_title,
    try_cast(regexp_extract(season_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS from_season,
    user_id, count(DISTINCT episode) AS depth
  FROM parsed_rows
  WHERE engaged AND user_id IS NOT NULL AND episode IS NOT NULL
  GROUP BY ALL
), successors AS (
  SELECT series_display_title, try(from_season - 1) AS from_season, user_id, true AS returned FROM depths
)
SELECT series_display_title, from_season, depth, count(*) AS users, count(returned) AS returned_users,
  count(returned) / count(*) AS return_rate
FROM (SELECT * FROM depths SEMI JOIN successors USING (series_display_title, from_season))
LEFT JOIN successors USING (series_display_title, from_season, user_id)
GROUP BY ALL
