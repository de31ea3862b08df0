-- Completion of the released episodes within both populations.
SELECT point.*, available AS episodes_total_available,
  count(*) FILTER (survived) AS cnt_users_ge_threshold_eps_time,
  count(*) FILTER (sequential) AS cnt_users_all_eps_1_to_n_time,
  count(*) FILTER (survived AND depth + 1 >= available) AS cnt_users_nminus1_avail_of_ge_n_eps_time,
  count(*) FILTER (survived AND depth = available) AS cnt_users_n_avail_of_ge_n_eps_time,
  count(*) FILTER (sequential AND depth + 1 >= available) AS cnt_users_nminus1_avail_of_all_1_to_n_time,
  count(*) FILTER (sequential AND depth = available) AS cnt_users_n_avail_of_all_1_to_n_time
FROM curve_pairs
GROUP BY point, available
