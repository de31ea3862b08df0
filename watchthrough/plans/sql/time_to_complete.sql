-- Order statistics of the completers' durations.
SELECT season_id, count(*) AS completers,
  list_sort(list(hours))[(completers + 1) // 2] AS median_hours,
  list_sort(list(hours))[(9 * completers + 9) // 10] AS p90_hours,
  count(*) FILTER (hours <= 24) AS within_day
FROM season_starters
WHERE depth = listed
GROUP BY season_id
