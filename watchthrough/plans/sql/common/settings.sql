-- The default parameters as of the reporting date.
SELECT DATE '2024-04-15' AS run_day, DATE '2024-01-01' AS cutoff, 2 AS min_minutes, 75 AS finish_percent,
  'PRIMARY_PLATFORM_GROUP' AS title_platform,
  coalesce(list(season_display_title) FILTER (rule_name = 'no_binge_cap'), []) AS uncapped_titles,
  coalesce(list(season_display_title) FILTER (rule_name = 'use_air_date'), []) AS air_date_titles
FROM title_rules
