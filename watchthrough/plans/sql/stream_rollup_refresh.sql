-- Once the stream has caught up, its table is the batch rollup.
SELECT * FROM completion_rollup
