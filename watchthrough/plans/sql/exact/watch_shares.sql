-- Every measurable share watched, per episode and window.
SELECT season.*, episode_number, days_since_premiere, list(minutes / runtime) AS shares
FROM recent_rows
WHERE minutes >= 0 AND isfinite(minutes) AND isfinite(runtime)
GROUP BY ALL
