-- The rollup under stricter settings and without title lists.
WITH settings AS (
  SELECT DATE '2023-09-03' AS cutoff, 5 AS min_minutes, 90 AS finish_percent, 'PARTNER_CHANNEL' AS title_platform,
    []::VARCHAR[] AS uncapped_titles, []::VARCHAR[] AS air_date_titles
)
SELECT * FROM {completion_rollup}
