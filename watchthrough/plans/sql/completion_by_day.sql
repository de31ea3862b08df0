-- The product-limit estimate of completion, with starters followed until the run date.
WITH viewed AS (
  SELECT season_id, user_id, listed, episode_id, epoch_us(min(started_at)) AS begun,
    epoch_us(min(started_at) FILTER (seconds_so_far >= 120)) AS engaged
  FROM running_plays, settings
  WHERE started_at < run_day
  GROUP BY ALL
), starters AS (
  SELECT season_id, count(engaged) = listed AS completed,
    (if(completed, max(engaged), epoch_us(run_day)) - min(begun)) // 86400000000 AS days
  FROM viewed, settings
  GROUP BY season_id, user_id, listed, run_day
  HAVING count(engaged) > 0
), steps AS (
  SELECT season_id, d.days AS days_after_start,
    count(*) FILTER (s.days = d.days AND completed) AS completers,
    count(*) FILTER (s.days = d.days AND NOT completed) AS censored,
    count(*) FILTER (s.days >= d.days) AS followed
  FROM (SELECT DISTINCT season_id, days FROM starters) d JOIN starters s USING (season_id)
  GROUP BY ALL
)
SELECT *,
  1 - product(1 - completers / followed) OVER (PARTITION BY season_id ORDER BY days_after_start) AS completed_share
FROM steps
