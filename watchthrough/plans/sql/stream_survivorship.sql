-- Starters and survivors at every listed position.
SELECT season_id, threshold_episode_n, count(*) AS starters,
  count(*) FILTER (depth >= threshold_episode_n) AS survivors,
  survivors / starters AS survivorship
FROM (SELECT *, unnest(generate_series(1, listed)) AS threshold_episode_n FROM season_starters)
GROUP BY 1, 2
