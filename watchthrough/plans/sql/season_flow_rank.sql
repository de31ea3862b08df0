-- The walker's distribution after 200 steps, by when it no longer changes.
WITH RECURSIVE visits AS (
  SELECT season_id, lead(season_id) OVER (PARTITION BY user_id ORDER BY min(started_at), season_id) AS next_id
  FROM usable_plays
  GROUP BY user_id, season_id
), nodes AS (
  SELECT season_id, (SELECT count(*) FROM visits i WHERE i.next_id = v.season_id) AS moves_in,
    count(next_id) AS moves_out,
    count(*) OVER () AS n
  FROM visits v
  GROUP BY season_id
), chances AS (
  SELECT a.season_id, b.season_id AS next_id,
    if(a.moves_out = 0, 1 / a.n, 0.15 / a.n + 0.85 * count(v.next_id) / a.moves_out) AS chance
  FROM nodes a CROSS JOIN nodes b LEFT JOIN visits v ON v.season_id = a.season_id AND v.next_id = b.season_id
  GROUP BY a.season_id, b.season_id, a.moves_out, a.n
), walk AS (
  SELECT 0 AS step, season_id, 1 / n AS flow_score FROM nodes
  UNION ALL
  SELECT step + 1, next_id, sum(flow_score * chance)
  FROM walk JOIN chances USING (season_id) WHERE step < 200 GROUP BY ALL
)
SELECT season_id, moves_in, moves_out, flow_score FROM nodes JOIN walk USING (season_id) WHERE step = 200
