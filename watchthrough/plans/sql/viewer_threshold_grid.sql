-- Each viewer at each position, with the numbers that the flags compare.
SELECT * EXCLUDE (depth, place, f), place.threshold_episode_n, place.episode_number, depth AS engaged_rows,
  place.episodes_total_adjusted, place.episodes_total_available, place.episodes_available_raw,
  place.batch_first_episode_number, place.batch_final_episode_number, place.batch_penultimate_episode_number
FROM flagged_pairs
