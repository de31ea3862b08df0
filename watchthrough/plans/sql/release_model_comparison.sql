-- Pooled and median season completion per release model, ownership and window.
WITH users AS (
  SELECT release_model, is_original, days_since_premiere, season, user_id, total, count(DISTINCT episode) AS depth
  FROM sized_rows
  GROUP BY ALL
), per_season AS (
  SELECT release_model, is_original, days_since_premiere, season, count(*) AS began,
    count(*) FILTER (depth >= total) AS ended
  FROM users
  GROUP BY ALL
)
SELECT release_model, is_original, days_since_premiere, count(*) AS season_count, sum(began)::BIGINT AS starters,
  sum(ended)::BIGINT AS completers, sum(ended) / sum(began) AS pooled_rate, median(ended / began) AS median_rate
FROM per_season
GROUP BY ALL
