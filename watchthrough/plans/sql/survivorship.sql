-- Starters and those with at least x engaged rows.
SELECT point.*, count(*) FILTER (depth >= 1) AS cnt_users_any_ep_time_threshold,
  count(*) FILTER (survived) AS cnt_users_ge_threshold_eps_time,
  cnt_users_ge_threshold_eps_time / nullif(cnt_users_any_ep_time_threshold, 0) AS survivorship_x_of_any
FROM curve_pairs
GROUP BY point
