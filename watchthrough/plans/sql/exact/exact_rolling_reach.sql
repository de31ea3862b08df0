-- Each season's engaging plays and their distinct users over the trailing 28 days.
SELECT season_id, started_at::DATE + later::INTEGER AS reach_date, count(*) AS plays, count(DISTINCT user_id) AS users
FROM usable_plays, range(28) r(later)
WHERE watch_seconds >= 120
GROUP BY ALL
