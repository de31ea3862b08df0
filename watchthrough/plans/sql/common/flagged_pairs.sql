-- Each viewer at each measured position, with the twelve flags as a list.
WITH viewers AS (
  SELECT season.*, series_premiere_dt, days_since_premiere, cohort_week, cohort_window_end_dt, viewer.*,
    count(*) FILTER (engaged) AS depth,
    list(episode) FILTER (engaged) AS engaged_with,
    list(episode::HUGEINT) FILTER (finished) AS done
  FROM recent_rows
  GROUP BY ALL
), places AS (
  SELECT DISTINCT * EXCLUDE (cohort_week),
    try_cast(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS episode,
    batch_first_episode_number::HUGEINT - 1 AS before_first
  FROM threshold_episode_lookup
)
SELECT v.* EXCLUDE (engaged_with, done), p AS place,
  list_transform([
    list_contains(done, episode),
    depth >= 1,
    depth >= threshold_episode_n,
    len(list_filter(engaged_with, lambda e: e <= before_first + threshold_episode_n)) = threshold_episode_n,
    depth + 1 >= episodes_total_adjusted,
    depth + 1 >= episodes_total_available,
    depth = episodes_total_adjusted,
    depth = episodes_total_available,
    list_contains(done, before_first + episodes_total_adjusted - 1),
    list_contains(done, batch_penultimate_episode_number),
    list_contains(done, before_first + episodes_total_adjusted),
    list_contains(done, batch_final_episode_number)
  ], lambda holds: coalesce(holds, false)) AS f
FROM viewers v
JOIN places p ON v.season_display_title = p.season_display_title AND v.series_display_title = p.series_display_title
  AND v.days_since_premiere = p.days_since_premiere AND ifnull(v.season_number, '0') = ifnull(p.season_number, '0')
