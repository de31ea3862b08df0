-- Viewers and starters per segment.
SELECT season.*, days_since_premiere, platform_group, plan_tier, count(DISTINCT viewer) AS viewers,
  count(DISTINCT viewer) FILTER (engaged) AS cnt_users_any_ep_time_threshold
FROM recent_rows
GROUP BY ALL
