-- The one position of each movie and window.
SELECT DISTINCT season.*, genre, release_model, is_original, episodes_initial_drop, episodes_intended_total,
  days_since_premiere, cohort_week,
  0::BIGINT AS episodes_total_adjusted, 0::BIGINT AS episodes_total_available, 0::BIGINT AS episodes_available_raw,
  1::BIGINT AS batch_first_episode_number, 0::BIGINT AS batch_final_episode_number,
  0::BIGINT AS batch_penultimate_episode_number, 1::BIGINT AS threshold_episode_n
FROM recent_rows
WHERE is_movie
