-- Each position with the episodes ranked at it.
SELECT s.*, episode_number, episode_title
FROM threshold_spine s
LEFT JOIN canonical_episode_title c ON threshold_episode_n = episode_seq_rank
  AND s.season_display_title = c.season_display_title AND s.series_display_title = c.series_display_title
  AND ifnull(s.season_number, '0') = ifnull(c.season_number, '0')
