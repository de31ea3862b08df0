-- The values of attributes that have more than one.
WITH attributes AS (
  SELECT season, days_since_premiere,
    unnest(['genre', 'is_original', 'release_model', 'episodes_initial_drop', 'episodes_intended_total',
      'series_premiere_dt', 'cohort_week', 'cohort_window_end_dt']) AS attribute,
    unnest([genre, is_original::VARCHAR, release_model, episodes_initial_drop, episodes_intended_total,
      series_premiere_dt::VARCHAR, cohort_week::VARCHAR, cohort_window_end_dt::VARCHAR]) AS attribute_value
  FROM parsed_rows
), counted AS (
  SELECT season, CASE WHEN attribute LIKE 'cohort%' THEN days_since_premiere END AS scope, attribute, attribute_value,
    count(*) AS source_rows
  FROM attributes
  GROUP BY ALL
)
SELECT season.*, scope AS days_since_premiere, attribute, attribute_value, source_rows
FROM counted
QUALIFY count(*) OVER (PARTITION BY season, scope, attribute) > 1
