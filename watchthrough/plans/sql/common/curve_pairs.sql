-- Each viewer of a series at each position, under one availability reading per window.
WITH windows AS (
  SELECT season_display_title, series_display_title, season_number, days_since_premiere,
    max(episodes_total_adjusted) AS total, max(episodes_total_available) AS available,
    min(batch_first_episode_number)::HUGEINT - 1 AS before_first,
    max(batch_final_episode_number) AS highest, max(batch_penultimate_episode_number) AS penultimate
  FROM episode_availability
  WHERE try_cast(regexp_extract(episodes_intended_total, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) > 1
  GROUP BY ALL
), viewers AS (
  SELECT season.*, days_since_premiere, viewer.*,
    count(*) FILTER (engaged) AS depth,
    list(episode) FILTER (engaged) AS engaged_with,
    list(episode::HUGEINT) FILTER (finished) AS done
  FROM recent_rows
  GROUP BY ALL
), pairs AS (
  SELECT *, unnest(generate_series(1, total)) AS threshold_episode_n
  FROM viewers JOIN windows USING (season_display_title, series_display_title, season_number, days_since_premiere)
)
SELECT *,
  struct_pack(season_display_title, series_display_title, season_number, days_since_premiere, platform_group, plan_tier,
    threshold_episode_n) AS point,
  depth >= threshold_episode_n AS survived,
  len(list_filter(engaged_with, lambda e: e <= before_first + threshold_episode_n)) = threshold_episode_n AS sequential
FROM pairs
