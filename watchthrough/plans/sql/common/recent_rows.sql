-- The lookback range, with each row's release date.
SELECT *,
  (series_premiere_dt - DATE '0001-01-01') + 7 * (episode::HUGEINT - initial_drop) AS scheduled_day,
  CASE
    WHEN by_air_date THEN episode_air_dt
    WHEN coalesce(release_model, 'Weekly') != 'Weekly' THEN series_premiere_dt
    WHEN episode_air_dt IS NOT NULL
      THEN if(episode_available_dt >= series_premiere_dt, episode_available_dt, episode_air_dt)
    WHEN scheduled_day BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
      THEN DATE '0001-01-01' + scheduled_day::INTEGER
  END AS released_on
FROM parsed_rows
WHERE is_recent
