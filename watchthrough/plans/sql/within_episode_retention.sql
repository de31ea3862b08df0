-- Users with a play over each minute mark.
SELECT episode_id, minute_mark,
  count(DISTINCT user_id) FILTER (60 * minute_mark BETWEEN from_second AND from_second + watch_seconds - 1)
    AS watching_users,
  count(DISTINCT user_id) AS episode_users, watching_users / episode_users AS retention
FROM (SELECT *, unnest(range(ceil(runtime)::BIGINT)) AS minute_mark FROM usable_plays WHERE isfinite(runtime))
GROUP BY 1, 2
