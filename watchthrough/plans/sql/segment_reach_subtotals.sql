-- Distinct starters per window by every subset of title, platform and plan.
SELECT days_since_premiere, grouping(season_display_title, platform_group, plan_tier)::BIGINT AS subtotal_level,
  season_display_title, platform_group, plan_tier, count(DISTINCT user_id) AS users
FROM recent_rows
WHERE engaged AND user_id IS NOT NULL
GROUP BY days_since_premiere, CUBE (season_display_title, platform_group, plan_tier)
