-- Starters of each season, and the users who started its whole chain.
WITH RECURSIVE starts AS (
  SELECT season_id, follows_season_id,
    ifnull(list(DISTINCT user_id) FILTER (engaged AND user_id IS NOT NULL), []) AS began
  FROM seasons s
  LEFT JOIN parsed_rows r
    ON season IS NOT DISTINCT FROM struct_pack(s.season_display_title, s.series_display_title, s.season_number)
  GROUP BY ALL
), chains AS (
  SELECT season_id, season_id AS root_season_id, 0::BIGINT AS generation, began, began AS loyal,
    len(began) AS root_starters
  FROM starts
  WHERE follows_season_id IS NULL OR follows_season_id NOT IN (SELECT season_id FROM seasons)
  UNION ALL
  SELECT s.season_id, root_season_id, generation + 1, s.began, list_intersect(loyal, s.began), root_starters
  FROM chains c JOIN starts s ON s.follows_season_id = c.season_id
)
SELECT season_id, root_season_id, generation, len(began) AS starters, len(loyal) AS loyal_users,
  len(loyal) / nullif(root_starters, 0) AS chain_retention
FROM chains
