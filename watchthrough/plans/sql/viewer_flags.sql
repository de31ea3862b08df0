-- The twelve flags of each viewer at each position.
SELECT * EXCLUDE (depth, place, f), place.threshold_episode_n, place.episode_number,
  f[1]::BIGINT AS watched_pct_threshold_of_this_ep,
  f[2]::BIGINT AS watched_any_one_ep_time_threshold,
  f[3]::BIGINT AS watched_at_least_x_eps_time_threshold,
  f[4]::BIGINT AS watched_all_eps_1_to_x_time_threshold,
  f[5]::BIGINT AS watched_n_minus_1_eps_time_threshold,
  f[6]::BIGINT AS watched_n_minus_1_avail_eps_time_threshold,
  f[7]::BIGINT AS watched_n_eps_time_threshold,
  f[8]::BIGINT AS watched_n_avail_eps_time_threshold,
  f[9]::BIGINT AS watched_pct_threshold_penultimate,
  f[10]::BIGINT AS watched_pct_threshold_avail_penultimate,
  f[11]::BIGINT AS watched_pct_threshold_final,
  f[12]::BIGINT AS watched_pct_threshold_avail_final
FROM flagged_pairs
