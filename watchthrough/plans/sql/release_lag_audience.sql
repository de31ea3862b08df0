-- Engaged users of each dated episode, by how many days after its release they became engaged.
WITH viewed AS (
  SELECT episode_id, user_id, min(started_at)::DATE AS engaged_on
  FROM running_plays
  WHERE seconds_so_far >= 120
  GROUP BY ALL
)
SELECT episode_id, season_id, released_on, count(*) AS users,
  if(released_on < run_day, count(*) FILTER (engaged_on <= released_on), NULL) AS users_by_day_0,
  if(released_on + 3 < run_day, count(*) FILTER (engaged_on <= released_on + 3), NULL) AS users_by_day_3,
  if(released_on + 7 < run_day, count(*) FILTER (engaged_on <= released_on + 7), NULL) AS users_by_day_7,
  if(released_on + 28 < run_day, count(*) FILTER (engaged_on <= released_on + 28), NULL) AS users_by_day_28
FROM viewed JOIN dated_episodes USING (episode_id), settings
WHERE released_on IS NOT NULL
GROUP BY episode_id, season_id, released_on, run_day
