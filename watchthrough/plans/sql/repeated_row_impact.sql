-- Completers by engaged rows against completers by distinct episodes.
WITH viewers AS (
  SELECT r.season, days_since_premiere, viewer, total, count(*) AS entries, count(DISTINCT episode) AS depth
  FROM recent_rows r JOIN season_lengths s ON r.season IS NOT DISTINCT FROM s.season
  WHERE engaged
  GROUP BY ALL
)
SELECT season.*, days_since_premiere, count(*) AS starters,
  count(*) FILTER (entries > depth) AS inflated_viewers,
  count(*) FILTER (entries = total) AS counted_completers,
  count(*) FILTER (entries = total AND depth != total) AS false_completers,
  count(*) FILTER (entries != total AND depth = total) AS missed_completers
FROM viewers
GROUP BY ALL
