-- The sixteen counts per position, premiere, week, platform and plan.
SELECT place.season_display_title AS season_label, series_premiere_dt AS premiere_date,
  place.series_display_title AS series_name, ifnull(place.season_number, '0') AS season_number,
  place.genre, place.release_model, place.is_original AS is_original_flag,
  place.episodes_initial_drop AS episodes_released_at_launch, place.episodes_intended_total AS episodes_total_intended,
  place.episodes_total_adjusted, place.episodes_total_available, place.episodes_available_raw,
  place.days_since_premiere AS cohort_days_since_premiere, cohort_week AS cohort_week_number, platform_group, plan_tier,
  place.threshold_episode_n, place.episode_number,
  place.batch_first_episode_number, place.batch_final_episode_number, place.batch_penultimate_episode_number,
  place.episode_title, max(cohort_window_end_dt) AS cohort_window_end_date,
  count(*) FILTER (f[1]) AS cnt_users_episode_pct_threshold,
  count(*) FILTER (f[2]) AS cnt_users_any_ep_time_threshold,
  count(*) FILTER (f[3]) AS cnt_users_ge_threshold_eps_time,
  count(*) FILTER (f[4]) AS cnt_users_all_eps_1_to_n_time,
  count(*) FILTER (f[3] AND f[5]) AS cnt_users_nminus1_of_ge_n_eps_time,
  count(*) FILTER (f[3] AND f[7]) AS cnt_users_n_of_ge_n_eps_time,
  count(*) FILTER (f[4] AND f[5]) AS cnt_users_nminus1_of_all_1_to_n_time,
  count(*) FILTER (f[4] AND f[7]) AS cnt_users_n_of_all_1_to_n_time,
  count(*) FILTER (f[1] AND f[9]) AS cnt_users_pct_threshold_penultimate_of_pct_x,
  count(*) FILTER (f[1] AND f[11]) AS cnt_users_pct_threshold_final_of_pct_x,
  count(*) FILTER (f[3] AND f[6]) AS cnt_users_nminus1_avail_of_ge_n_eps_time,
  count(*) FILTER (f[3] AND f[8]) AS cnt_users_n_avail_of_ge_n_eps_time,
  count(*) FILTER (f[4] AND f[6]) AS cnt_users_nminus1_avail_of_all_1_to_n_time,
  count(*) FILTER (f[4] AND f[8]) AS cnt_users_n_avail_of_all_1_to_n_time,
  count(*) FILTER (f[1] AND f[10]) AS cnt_users_pct_threshold_avail_penultimate_of_pct_x,
  count(*) FILTER (f[1] AND f[12]) AS cnt_users_pct_threshold_avail_final_of_pct_x
FROM flagged_pairs
GROUP BY place, series_premiere_dt, cohort_week, platform_group, plan_tier
