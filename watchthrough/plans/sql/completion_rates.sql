-- The rollup with its rates.
WITH rollup_rows AS (SELECT * FROM completion_rollup)
SELECT * FROM {rated_rows}
