-- Users against viewers, and the completers that only whole users show.
SELECT season.*, days_since_premiere, count(*) AS users, sum(parts)::BIGINT AS viewers,
  count(*) FILTER (parts > 1) AS split_users, count(*) FILTER (depth >= total) AS user_completers,
  count(*) FILTER (depth >= total AND best_part < total) AS hidden_completers
FROM (
  SELECT season, days_since_premiere, user_id, total, count(DISTINCT viewer) AS parts, count(DISTINCT episode) AS depth,
    max(part_depth) AS best_part
  FROM (
    SELECT *, count(DISTINCT episode) OVER (PARTITION BY season, days_since_premiere, viewer) AS part_depth
    FROM sized_rows
  )
  GROUP BY ALL
)
GROUP BY ALL
