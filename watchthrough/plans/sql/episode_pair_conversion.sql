-- Finishers of each episode, and those of them who finished each later one.
WITH done AS (
  SELECT DISTINCT season, episode, user_id
  FROM recent_rows WHERE finished AND user_id IS NOT NULL AND episode IS NOT NULL
), pairs AS (
  SELECT a.season, a.episode AS from_episode, later.episode AS to_episode,
    count(*) AS from_finishers, count(b.user_id) AS both_finishers
  FROM done a
  JOIN (SELECT DISTINCT season, episode FROM done) later
    ON a.season IS NOT DISTINCT FROM later.season AND a.episode < later.episode
  LEFT JOIN done b ON a.season IS NOT DISTINCT FROM b.season AND a.user_id = b.user_id AND b.episode = later.episode
  GROUP BY ALL
)
SELECT season.*, * EXCLUDE (season), both_finishers / from_finishers AS conversion_rate FROM pairs
