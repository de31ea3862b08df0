-- Each user's episodes, longest run, and first and completing window per season.
WITH placed AS (
  SELECT *, episode::HUGEINT - dense_rank() OVER (PARTITION BY season, user_id ORDER BY episode) AS run,
    count(DISTINCT episode) OVER (PARTITION BY season, user_id, days_since_premiere) AS window_depth
  FROM sized_rows
)
SELECT season.*, user_id, count(DISTINCT episode) AS episodes_engaged, max(episode) AS highest_episode,
  max(run_length) AS longest_run, min(days_since_premiere) AS started_days,
  min(days_since_premiere) FILTER (window_depth >= total) AS completed_days
FROM (SELECT *, count(DISTINCT episode) OVER (PARTITION BY season, user_id, run) AS run_length FROM placed)
GROUP BY season, user_id
