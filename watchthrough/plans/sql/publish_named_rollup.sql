-- The twice refreshed rollup with its rates.
WITH rollup_rows AS (SELECT * FROM refresh_rollup)
SELECT * FROM {rated_rows}
