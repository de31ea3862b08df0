-- Catalogue episodes with their numbers, usable runtimes and the size of their season.
SELECT *,
  try_cast(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS episode,
  CASE WHEN episode_runtime_minutes > 0 AND NOT isnan(episode_runtime_minutes) THEN episode_runtime_minutes END
    AS runtime,
  count(*) OVER (PARTITION BY season_id) AS listed
FROM episodes
