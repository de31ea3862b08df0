-- The enclosing rollup_rows with each count over its population.
SELECT * EXCLUDE (starters, survivors, sequential, finishers),
  cnt_users_episode_pct_threshold / starters AS episodic_completion_rate,
  cnt_users_ge_threshold_eps_time / starters AS survivorship_x_of_any,
  cnt_users_all_eps_1_to_n_time / starters AS rate_all_eps_1_to_n_time,
  cnt_users_nminus1_of_ge_n_eps_time / survivors AS rate_nminus1_of_ge_n_eps_time,
  cnt_users_n_of_ge_n_eps_time / survivors AS rate_n_of_ge_n_eps_time,
  cnt_users_nminus1_of_all_1_to_n_time / sequential AS rate_nminus1_of_all_1_to_n_time,
  cnt_users_n_of_all_1_to_n_time / sequential AS rate_n_of_all_1_to_n_time,
  cnt_users_pct_threshold_penultimate_of_pct_x / finishers AS rate_pct_threshold_penultimate_of_pct_x,
  cnt_users_pct_threshold_final_of_pct_x / finishers AS rate_pct_threshold_final_of_pct_x,
  cnt_users_nminus1_avail_of_ge_n_eps_time / survivors AS rate_nminus1_avail_of_ge_n_eps_time,
  cnt_users_n_avail_of_ge_n_eps_time / survivors AS rate_n_avail_of_ge_n_eps_time,
  cnt_users_nminus1_avail_of_all_1_to_n_time / sequential AS rate_nminus1_avail_of_all_1_to_n_time,
  cnt_users_n_avail_of_all_1_to_n_time / sequential AS rate_n_avail_of_all_1_to_n_time,
  cnt_users_pct_threshold_avail_penultimate_of_pct_x / finishers AS rate_pct_threshold_avail_penultimate_of_pct_x,
  cnt_users_pct_threshold_avail_final_of_pct_x / finishers AS rate_pct_threshold_avail_final_of_pct_x
FROM (
  SELECT *, nullif(cnt_users_any_ep_time_threshold, 0) AS starters,
    nullif(cnt_users_ge_threshold_eps_time, 0) AS survivors,
    nullif(cnt_users_all_eps_1_to_n_time, 0) AS sequential, nullif(cnt_users_episode_pct_threshold, 0) AS finishers
  FROM rollup_rows
)
