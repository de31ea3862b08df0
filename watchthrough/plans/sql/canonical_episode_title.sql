-- The most watched spelling and the rank of each episode.
SELECT a.season_display_title, a.series_display_title, a.season_number, a.episode_number,
  first(episode_display_title ORDER BY users_cnt DESC, episode_display_title NULLS LAST) AS episode_title,
  max(users_cnt) AS users_cnt, episode_seq_rank
FROM episode_title_audience a
JOIN episode_sequence_rank r ON [a.season_display_title, a.series_display_title, a.season_number, a.episode_number]
  IS NOT DISTINCT FROM [r.season_display_title, r.series_display_title, r.season_number, r.episode_number]
GROUP BY ALL
