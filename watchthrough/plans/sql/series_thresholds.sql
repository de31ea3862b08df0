-- Positions 1 to the adjusted total, for each variant of a series and each availability reading of its window.
SELECT DISTINCT v.*, episodes_total_adjusted, episodes_total_available, episodes_available_raw,
  batch_first_episode_number, batch_final_episode_number, batch_penultimate_episode_number,
  unnest(generate_series(1, episodes_total_adjusted)) AS threshold_episode_n
FROM (
  SELECT DISTINCT season.*, genre, release_model, is_original, episodes_initial_drop, episodes_intended_total,
    days_since_premiere, cohort_week
  FROM recent_rows
  WHERE intended_total > 1
) v
JOIN episode_availability USING (season_display_title, series_display_title, season_number, days_since_premiere)
