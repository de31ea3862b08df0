-- The funnel, numbered in reading order.
SELECT row_number() OVER (
    ORDER BY premiere_date, season_label, series_name, season_number, cohort_days_since_premiere,
      cohort_week_number NULLS FIRST, platform_group NULLS FIRST, plan_tier NULLS FIRST, threshold_episode_n,
      episode_number NULLS FIRST, episode_title NULLS FIRST,
      cnt_users_episode_pct_threshold, cnt_users_any_ep_time_threshold, cnt_users_ge_threshold_eps_time
  ) AS report_position,
  premiere_date, season_label, series_name, season_number, cohort_days_since_premiere, cohort_week_number,
  platform_group, plan_tier, threshold_episode_n, episode_number, episode_title,
  cnt_users_episode_pct_threshold, cnt_users_any_ep_time_threshold, cnt_users_ge_threshold_eps_time,
  episodic_completion_rate, survivorship_x_of_any
FROM completion_rates
