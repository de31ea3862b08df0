-- Engaged viewers and finishers of each episode, with the segment's starters.
WITH counted AS (
  SELECT *, count(DISTINCT viewer) FILTER (engaged)
    OVER (PARTITION BY season, days_since_premiere, platform_group, plan_tier) AS starters
  FROM recent_rows
)
SELECT season.*, days_since_premiere, platform_group, plan_tier, episode, starters,
  count(DISTINCT viewer) FILTER (engaged) AS engaged_viewers, count(DISTINCT viewer) FILTER (finished) AS finishers,
  finishers / nullif(starters, 0) AS episodic_completion_rate
FROM counted
WHERE episode IS NOT NULL
GROUP BY season, days_since_premiere, platform_group, plan_tier, episode, starters
