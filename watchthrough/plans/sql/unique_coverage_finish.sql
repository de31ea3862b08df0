-- Summed time against covered time, found by sweeping over the edges of each user's plays.
WITH edges AS (
  SELECT episode_id, user_id, runtime * 60 AS episode_seconds, watch_seconds, step,
    least(if(step = 1, from_second, from_second + watch_seconds), episode_seconds) AS edge
  FROM usable_plays, unnest([1, -1]) s(step)
  WHERE isfinite(runtime)
), swept AS (
  SELECT *, sum(step) OVER along AS open_plays, lead(edge) OVER along - edge AS width
  FROM edges
  WINDOW along AS (PARTITION BY episode_id, user_id ORDER BY edge)
), users AS (
  SELECT episode_id, user_id, episode_seconds, sum(watch_seconds) FILTER (step = 1) AS summed,
    sum(if(open_plays > 0, width, 0)) AS covered
  FROM swept
  GROUP BY ALL
)
SELECT episode_id, count(*) AS users, count(*) FILTER (summed >= 0.75 * episode_seconds) AS finishers_by_time,
  count(*) FILTER (covered >= 0.75 * episode_seconds) AS finishers_by_coverage,
  avg(covered / episode_seconds) AS mean_coverage
FROM users
GROUP BY ALL
