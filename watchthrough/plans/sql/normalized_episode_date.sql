-- The release date of each distinct set of episode dates.
SELECT DISTINCT season.*, release_model, episodes_initial_drop, series_premiere_dt, episode_number, episode_air_dt,
  episode_available_dt, released_on AS normalized_episode_dt
FROM recent_rows
