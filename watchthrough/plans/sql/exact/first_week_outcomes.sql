-- First-week starters of recent seasons, and whether they had all but one episode by day 70.
WITH sized AS (
  SELECT *, bool_or(days_since_premiere = 70) OVER (PARTITION BY season) AS has_outcome,
    max(intended_total) FILTER (days_since_premiere = 7) OVER (PARTITION BY season) AS total
  FROM recent_rows
)
SELECT season.*, user_id, count(DISTINCT episode) FILTER (days_since_premiere = 7) AS first_week_depth,
  if(has_outcome, count(DISTINCT episode) FILTER (days_since_premiere = 70) >= total - 1, NULL)::BIGINT AS completed
FROM sized
WHERE engaged AND user_id IS NOT NULL AND total > 2
GROUP BY season, user_id, total, has_outcome
HAVING first_week_depth > 0
