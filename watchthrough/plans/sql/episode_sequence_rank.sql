-- The gap-free rank of each episode on the title platform.
SELECT DISTINCT season.*, episode_number,
  dense_rank() OVER (PARTITION BY season ORDER BY episode NULLS FIRST) AS episode_seq_rank
FROM recent_rows
WHERE on_title_platform
