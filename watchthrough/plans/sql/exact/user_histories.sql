-- The titles that each user started, in order.
SELECT user_id, list_sort(list(DISTINCT season_display_title)) AS titles
FROM parsed_rows
WHERE engaged AND user_id IS NOT NULL AND season_display_title IS NOT NULL
GROUP BY ALL
