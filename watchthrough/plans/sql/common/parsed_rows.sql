-- Source rows with their texts read as numbers and their measures judged.
SELECT source_rows.*,
  struct_pack(season_display_title, series_display_title, season_number) AS season,
  struct_pack(user_id, plan_tier, platform_group) AS viewer,
  try_cast(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS episode,
  try_cast(regexp_extract(episodes_initial_drop, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS initial_drop,
  try_cast(regexp_extract(episodes_intended_total, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS intended_total,
  coalesce(intended_total = 0 OR regexp_full_match(episodes_intended_total, '[\s\v\x85\pZ]*'), false) AS is_movie,
  CASE WHEN NOT isnan(episode_watch_minutes) THEN episode_watch_minutes END AS minutes,
  CASE WHEN episode_runtime_minutes > 0 AND NOT isnan(episode_runtime_minutes) THEN episode_runtime_minutes END
    AS runtime,
  coalesce(minutes >= min_minutes, false) AS engaged,
  coalesce(if(runtime IS NULL, finish_percent = 75 AND episode_watch_75pct_flag = 1,
    minutes / runtime >= finish_percent / 100 AND NOT isnan(minutes / runtime)), false) AS finished,
  coalesce(list_contains(uncapped_titles, season_display_title), false) AS is_exempt,
  coalesce(list_contains(air_date_titles, season_display_title), false) AS by_air_date,
  coalesce(platform_group = title_platform, false) AS on_title_platform,
  series_premiere_dt >= cutoff AS is_recent
FROM source_rows, settings
