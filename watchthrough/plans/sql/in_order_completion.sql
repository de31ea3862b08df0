-- Starters and completers whose first plays never go back in time as the episode number rises.
WITH engaged AS (
  SELECT season_id, user_id, episode, min(started_at) AS first_start,
    first_start < lag(first_start) OVER (PARTITION BY season_id, user_id ORDER BY episode) AS falls
  FROM usable_plays
  WHERE episode IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING sum(watch_seconds) >= 120
), users AS (
  SELECT season_id, user_id, count(*) AS depth, count(*) FILTER (falls) = 0 AS in_order FROM engaged GROUP BY ALL
)
SELECT season_id, count(*) AS starters, count(*) FILTER (in_order) AS in_order_users,
  count(*) FILTER (depth = numbers) AS completers, count(*) FILTER (in_order AND depth = numbers) AS in_order_completers
FROM users
JOIN (SELECT season_id, count(DISTINCT episode) AS numbers FROM listed_episodes GROUP BY ALL) USING (season_id)
GROUP BY ALL
