-- Per grain, the source rows or else the row of the last change, unless that is a delete.
SELECT * EXCLUDE (change_id, change_type, received_at)
FROM (
  SELECT * FROM episode_engagement
  UNION ALL BY NAME
  SELECT DISTINCT * FROM engagement_changes WHERE change_type IN ('upsert', 'delete')
)
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = rank() OVER (
  PARTITION BY season_display_title, series_display_title, season_number, days_since_premiere,
    user_id, plan_tier, platform_group, episode_number
  ORDER BY received_at DESC NULLS LAST, change_id DESC
)
