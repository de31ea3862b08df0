-- The users with at least x distinct engaged episodes, per season and window.
WITH depths AS (
  SELECT season, days_since_premiere, user_id, count(DISTINCT episode) AS depth FROM engaged_rows GROUP BY ALL
)
SELECT season.*, days_since_premiere, threshold_episode_n, count(*) AS users, list(user_id) AS user_ids
FROM (SELECT *, unnest(generate_series(1, depth)) AS threshold_episode_n FROM depths)
GROUP BY ALL
