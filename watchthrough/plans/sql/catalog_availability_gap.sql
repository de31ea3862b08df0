-- Catalogue episodes that are released, and those of them without a row, per season and window.
WITH windows AS (
  SELECT season_id, days_since_premiere, max(cohort_window_end_dt) AS window_end,
    list(DISTINCT episode_number) AS seen, bool_or(episode_number IS NULL) AS seen_unnumbered
  FROM recent_rows r
  JOIN seasons s
    ON season IS NOT DISTINCT FROM struct_pack(s.season_display_title, s.series_display_title, s.season_number)
  WHERE days_since_premiere IS NOT NULL
  GROUP BY ALL
)
SELECT season_id, days_since_premiere, count(episode_id) AS catalog_episodes,
  count(*) FILTER (released_on <= window_end) AS released_episodes,
  count(*) FILTER (released_on <= window_end AND NOT ifnull(list_contains(seen, episode_number), seen_unnumbered))
    AS unseen_episodes
FROM windows LEFT JOIN dated_episodes USING (season_id)
GROUP BY ALL
