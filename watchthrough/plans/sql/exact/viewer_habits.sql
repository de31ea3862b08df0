-- Each user's breadth, depth and share of finished episodes.
SELECT user_id, count(DISTINCT season) AS seasons_started, count(*) / seasons_started AS mean_depth,
  avg(done::INTEGER) AS finish_share
FROM (SELECT user_id, season, episode, bool_or(finished) AS done FROM engaged_rows GROUP BY ALL)
GROUP BY user_id
