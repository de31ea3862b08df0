-- The rollup that the enclosing `run` writes, less the premieres that the run after it replaces.
WITH settings AS (SELECT usual.* REPLACE (run_date - 105 AS cutoff) FROM usual, run),
  source_rows AS (SELECT e.* FROM episode_engagement e, run WHERE cohort_window_end_dt < run_date)
SELECT r.*, run_date AS refreshed_on
FROM {completion_rollup} r, run
WHERE next_date IS NULL OR premiere_date < next_date - 105
