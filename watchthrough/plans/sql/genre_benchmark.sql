-- Each season against the other seasons of its genre and age.
WITH rates AS (
  SELECT genre, days_since_premiere, season, count(*) AS starters, count(*) FILTER (depth >= total) AS completers
  FROM (
    SELECT genre, days_since_premiere, season, user_id, total, count(DISTINCT episode) AS depth
    FROM sized_rows GROUP BY ALL
  )
  GROUP BY ALL
), compared AS (
  SELECT own.genre, own.days_since_premiere, own.season, own.starters, own.completers / own.starters AS completion_rate,
    1 + count(*) FILTER (peer.completers / peer.starters > own.completers / own.starters) AS genre_rank,
    count(peer.starters) AS peer_count, sum(peer.completers) / sum(peer.starters) AS peer_rate
  FROM rates own
  LEFT JOIN rates peer
    ON own.genre IS NOT DISTINCT FROM peer.genre AND own.days_since_premiere = peer.days_since_premiere
    AND own.season IS DISTINCT FROM peer.season
  GROUP BY ALL
)
SELECT genre, days_since_premiere, season.*, starters, completion_rate, genre_rank, peer_count, peer_rate FROM compared
