-- What three consecutive refreshes leave in the table.
WITH usual AS (SELECT * FROM settings)
(WITH run AS (SELECT DATE '2024-02-19' AS run_date, DATE '2024-03-18' AS next_date) SELECT * FROM {scheduled_rollup})
UNION ALL
(WITH run AS (SELECT DATE '2024-03-18' AS run_date, DATE '2024-04-15' AS next_date) SELECT * FROM {scheduled_rollup})
UNION ALL
(WITH run AS (SELECT DATE '2024-04-15' AS run_date, NULL::DATE AS next_date) SELECT * FROM {scheduled_rollup})
