-- Starters and those engaged with all of the first x episodes.
SELECT point.*, count(*) FILTER (depth >= 1) AS cnt_users_any_ep_time_threshold,
  count(*) FILTER (sequential) AS cnt_users_all_eps_1_to_n_time,
  cnt_users_all_eps_1_to_n_time / nullif(cnt_users_any_ep_time_threshold, 0) AS rate_all_eps_1_to_n_time
FROM curve_pairs
GROUP BY point
