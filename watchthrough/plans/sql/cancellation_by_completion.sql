-- Starters with a cancellation in the 30 days after their last play.
SELECT season_id, depth = listed AS completed, count(*) AS users, count(*) FILTER (cancelled) AS cancelled_users,
  count(*) FILTER (cancelled) / count(*) AS cancel_rate
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM subscription_events e
    WHERE e.user_id = s.user_id AND event_kind = 'cancel' AND event_at > last_play
      AND event_at <= last_play + INTERVAL 720 HOUR
  ) AS cancelled
  FROM season_starters s
  WHERE last_play < TIMESTAMP '2024-03-16'
)
GROUP BY ALL
