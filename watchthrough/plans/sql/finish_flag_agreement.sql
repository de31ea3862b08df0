-- The platform's mark against the measured share.
SELECT season.*, platform_group, count(*) - count(runtime) AS fallback_rows,
  count(*) FILTER (mark = 1 AND finished) AS both_finished, count(*) FILTER (mark = 0 AND finished) AS measured_only,
  count(*) FILTER (mark = 1 AND NOT finished) AS flag_only,
  count(*) FILTER (mark = 0 AND NOT finished) AS neither_finished,
  (both_finished + neither_finished) / nullif(count(*) FILTER (mark IN (0, 1)), 0) AS agreement_rate
FROM (
  SELECT *, CASE WHEN runtime IS NOT NULL AND minutes IS NOT NULL THEN episode_watch_75pct_flag END AS mark
  FROM parsed_rows
)
GROUP BY season, platform_group
