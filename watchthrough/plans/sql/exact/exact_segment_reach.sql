-- Distinct starters by every subset of genre, platform and plan.
SELECT grouping(genre, platform_group, plan_tier) AS subtotal_level, genre, platform_group, plan_tier,
  count(DISTINCT user_id) AS users
FROM recent_rows
WHERE engaged AND user_id IS NOT NULL
GROUP BY CUBE (genre, platform_group, plan_tier)
