-- The largest adjusted total of each season with more than one episode.
SELECT struct_pack(season_display_title, series_display_title, season_number) AS season,
  max(episodes_total_adjusted) AS total
FROM episode_availability
GROUP BY ALL
HAVING total > 1
