-- Watch time per episode, viewer and closed window, with the catalogue's columns.
SELECT episode_id, days AS days_since_premiere, user_id, plan_tier, platform_group,
  s.* EXCLUDE (season_id, follows_season_id), episode_number, episode_display_title, episode_air_dt,
  episode_available_dt,
  days // 7 AS cohort_week, window_end AS cohort_window_end_dt, seconds / 60 AS episode_watch_minutes,
  episode_runtime_minutes, coalesce(seconds >= 45 * runtime, false)::BIGINT AS episode_watch_75pct_flag
FROM (
  SELECT episode_id, days, p.user_id, plan_tier, platform_group, series_premiere_dt + days::INTEGER - 1 AS window_end,
    sum(watch_seconds) AS seconds
  FROM usable_plays p JOIN play_plan_attribution USING (play_id) JOIN seasons USING (season_id),
    unnest([7, 14, 21, 28, 42, 56, 70, 91]::BIGINT[]) w(days)
  WHERE started_at::DATE BETWEEN series_premiere_dt AND window_end AND window_end < DATE '2024-04-15'
  GROUP BY ALL
)
JOIN listed_episodes USING (episode_id)
JOIN seasons s USING (season_id)
