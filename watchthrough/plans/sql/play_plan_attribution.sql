-- Each play with the last plan event at or before its start.
SELECT play_id, p.user_id, subscription_event_id, CASE WHEN event_kind != 'cancel' THEN plan_tier END AS plan_tier
FROM plays p
LEFT JOIN (SELECT * FROM subscription_events WHERE event_kind IN ('start', 'switch', 'cancel')) e
  ON p.user_id = e.user_id AND event_at <= started_at
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY event_at DESC, subscription_event_id DESC) = 1
