-- The rollup of the corrected source.
WITH source_rows AS (SELECT * FROM merge_engagement_changes)
SELECT * FROM {completion_rollup}
