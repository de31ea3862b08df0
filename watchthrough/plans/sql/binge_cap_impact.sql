-- Completion of split binge releases against the drop and against the total.
SELECT season.*, days_since_premiere, initial_drop, intended_total, is_exempt,
  count(*) FILTER (depth > 0) AS starters,
  count(*) FILTER (depth > 0 AND depth = initial_drop) AS capped_completers,
  count(*) FILTER (depth > 0 AND depth > initial_drop) AS beyond_cap,
  count(*) FILTER (depth = intended_total) AS uncapped_completers
FROM (
  SELECT season, days_since_premiere, initial_drop, intended_total, is_exempt, viewer,
    count(*) FILTER (engaged) AS depth
  FROM recent_rows
  WHERE release_model = 'Binge' AND initial_drop != intended_total AND intended_total > 1
  GROUP BY ALL
)
GROUP BY ALL
