-- Users per spelling of each episode title.
SELECT season.*, episode_number, episode_display_title, count(DISTINCT user_id) AS users_cnt
FROM recent_rows
WHERE on_title_platform
GROUP BY ALL
