-- Starters, completers and finishers under each pair of thresholds.
WITH judged AS (
  SELECT r.season, days_since_premiere, viewer, total, least_minutes, percent, minutes >= least_minutes AS counts,
    if(runtime IS NULL, percent = 75 AND episode_watch_75pct_flag = 1,
      minutes / runtime >= percent / 100 AND NOT isnan(minutes / runtime)) AS done
  FROM recent_rows r JOIN season_lengths s ON r.season IS NOT DISTINCT FROM s.season,
    unnest([1, 2, 5, 10]::BIGINT[]) m(least_minutes), unnest([50, 75, 90]::BIGINT[]) p(percent)
), viewers AS (
  SELECT * EXCLUDE (counts, done), count(*) FILTER (counts) AS depth, count(*) FILTER (done) AS done_rows,
    count(*) FILTER (counts AND done) AS done_depth
  FROM judged
  GROUP BY ALL
)
SELECT season.*, days_since_premiere, least_minutes AS min_threshold_mins, percent AS finish_pct_threshold,
  count(*) FILTER (depth > 0) AS starters, count(*) FILTER (depth = total) AS completers,
  count(*) FILTER (done_rows > 0) AS finishers,
  count(*) FILTER (depth = total AND done_depth = total) AS finishing_completers
FROM viewers
GROUP BY ALL
