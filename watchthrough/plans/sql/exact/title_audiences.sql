-- The starters of each title.
SELECT season_display_title AS title, list(DISTINCT user_id) AS users
FROM parsed_rows
WHERE engaged AND user_id IS NOT NULL AND title IS NOT NULL
GROUP BY ALL
