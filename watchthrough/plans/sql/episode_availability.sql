-- Episode bounds and totals per season, window and release metadata.
WITH windows AS (
  SELECT season, days_since_premiere, cohort_week, release_model, episodes_initial_drop, episodes_intended_total,
    if(release_model = 'Binge' AND initial_drop != intended_total AND season_display_title IS NOT NULL
        AND NOT is_exempt,
      initial_drop, intended_total) AS total,
    count(DISTINCT episode_number) FILTER (released_on <= cohort_window_end_dt) AS released_texts,
    list(DISTINCT episode) FILTER (released_on <= cohort_window_end_dt AND episode IS NOT NULL) AS released_numbers,
    min(episode) AS lowest, max(episode) AS highest
  FROM recent_rows
  GROUP BY ALL
)
SELECT season.*, days_since_premiere, cohort_week, release_model, episodes_initial_drop, episodes_intended_total,
  total AS episodes_total_adjusted,
  if(released_texts < total, released_texts, total) AS episodes_total_available,
  released_texts AS episodes_available_raw,
  lowest AS batch_first_episode_number,
  highest AS batch_final_episode_number,
  list_sort(released_numbers)[-2] AS batch_penultimate_episode_number
FROM windows
