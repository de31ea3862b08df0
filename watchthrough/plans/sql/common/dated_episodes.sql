-- Catalogue episodes with their release dates.
SELECT season_id, episode_id, episode_number,
  (series_premiere_dt - DATE '0001-01-01') + 7 * (episode::HUGEINT
    - try_cast(regexp_extract(episodes_initial_drop, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS scheduled_day,
  CASE
    WHEN list_contains(air_date_titles, season_display_title) THEN episode_air_dt
    WHEN coalesce(release_model, 'Weekly') != 'Weekly' THEN series_premiere_dt
    WHEN episode_air_dt IS NOT NULL
      THEN if(episode_available_dt < series_premiere_dt, episode_air_dt, ifnull(episode_available_dt, episode_air_dt))
    WHEN scheduled_day BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
      THEN DATE '0001-01-01' + scheduled_day::INTEGER
  END AS released_on
FROM listed_episodes JOIN seasons USING (season_id), settings
