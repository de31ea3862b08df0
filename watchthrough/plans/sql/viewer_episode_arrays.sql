-- Each viewer's rows as one sorted list.
SELECT season.*, series_premiere_dt, days_since_premiere, cohort_week, cohort_window_end_dt, viewer.*,
  string_agg(entry, ',' ORDER BY entry) AS episode_behavior, count(*) AS entries,
  count(*) FILTER (engaged) AS engaged_entries
FROM (SELECT *, concat(episode_number, ':', engaged::INTEGER, ':', finished::INTEGER) AS entry FROM recent_rows)
GROUP BY ALL
