-- Each user's numbered plays of a season in order, with the season's finale.
SELECT season_id, finale, list(episode ORDER BY started_at, play_id) AS played
FROM usable_plays
JOIN (SELECT season_id, max(episode) AS finale FROM listed_episodes GROUP BY ALL) USING (season_id)
WHERE episode IS NOT NULL
GROUP BY season_id, finale, user_id
