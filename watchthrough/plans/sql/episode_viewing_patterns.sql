-- The ten most common episode sets of each season.
WITH patterns AS (
  SELECT season, watched, array_to_string(watched, ',') AS pattern, count(*) AS users
  FROM (SELECT season, user_id, list_sort(list(DISTINCT episode)) AS watched FROM engaged_rows GROUP BY ALL)
  GROUP BY ALL
), seen AS (
  SELECT season AS seen_in, list(DISTINCT episode) AS known FROM engaged_rows GROUP BY ALL
)
SELECT season.*, row_number() OVER (PARTITION BY season ORDER BY users DESC, pattern) AS pattern_rank, pattern, users,
  users / sum(users) OVER (PARTITION BY season) AS user_share,
  len(list_filter(known, lambda e: e < watched[-1] AND NOT list_contains(watched, e))) > 0 AS has_skip
FROM patterns JOIN seen ON season IS NOT DISTINCT FROM seen_in
QUALIFY pattern_rank <= 10
