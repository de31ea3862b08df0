-- Users of at least each depth on day 14 and, where known, on day 70 of recent seasons.
WITH sized AS (
  SELECT *, bool_or(days_since_premiere = 70) OVER (PARTITION BY season) AS has_outcome,
    max(intended_total) FILTER (days_since_premiere = 14) OVER (PARTITION BY season) AS total
  FROM recent_rows
), depths AS (
  SELECT season, total, count(DISTINCT episode) FILTER (days_since_premiere = 14) AS early,
    if(has_outcome, count(DISTINCT episode) FILTER (days_since_premiere = 70), NULL) AS late
  FROM sized
  WHERE engaged AND user_id IS NOT NULL AND total > 1
  GROUP BY season, user_id, total, has_outcome
)
SELECT season.*, threshold_episode_n, count(*) FILTER (early >= threshold_episode_n) AS day14_users,
  sum((late >= threshold_episode_n)::INTEGER)::BIGINT AS day70_users
FROM (SELECT *, unnest(generate_series(1, total)) AS threshold_episode_n FROM depths)
GROUP BY season, threshold_episode_n
HAVING max(early) > 0
