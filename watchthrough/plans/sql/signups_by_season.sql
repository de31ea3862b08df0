-- Sign-ups by the season of the first engaging play that they govern within a week.
WITH credited AS (
  SELECT e.user_id, season_id
  FROM usable_plays
  JOIN play_plan_attribution USING (play_id)
  JOIN subscription_events e USING (subscription_event_id)
  WHERE event_kind = 'start' AND watch_seconds >= 120 AND started_at <= event_at + INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY subscription_event_id ORDER BY started_at, season_id) = 1
)
SELECT season_id, count(*) AS signups, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (depth = listed) AS completers, completers / users AS completion_rate
FROM credited LEFT JOIN season_starters USING (season_id, user_id)
GROUP BY season_id
