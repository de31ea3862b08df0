-- Completion of the planned season within both populations.
SELECT point.*, total AS episodes_total_adjusted,
  count(*) FILTER (survived) AS cnt_users_ge_threshold_eps_time,
  count(*) FILTER (sequential) AS cnt_users_all_eps_1_to_n_time,
  count(*) FILTER (survived AND depth + 1 >= total) AS cnt_users_nminus1_of_ge_n_eps_time,
  count(*) FILTER (survived AND depth = total) AS cnt_users_n_of_ge_n_eps_time,
  count(*) FILTER (sequential AND depth + 1 >= total) AS cnt_users_nminus1_of_all_1_to_n_time,
  count(*) FILTER (sequential AND depth = total) AS cnt_users_n_of_all_1_to_n_time
FROM curve_pairs
GROUP BY point, total
