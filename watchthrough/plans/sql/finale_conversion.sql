-- Finishers of the episode ranked x, and those of them who finished each of the last episodes.
WITH ranked AS (
  SELECT DISTINCT season_display_title, series_display_title, season_number, episode_seq_rank AS threshold_episode_n,
    try_cast(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS episode
  FROM episode_sequence_rank
), finishers AS (
  SELECT * REPLACE (CASE WHEN list_contains(done, episode) THEN done END AS done)
  FROM curve_pairs
  LEFT JOIN ranked USING (season_display_title, series_display_title, season_number, threshold_episode_n)
)
SELECT point.*, count(done) AS cnt_users_episode_pct_threshold,
  count(*) FILTER (list_contains(done, before_first + total - 1)) AS cnt_users_pct_threshold_penultimate_of_pct_x,
  count(*) FILTER (list_contains(done, before_first + total)) AS cnt_users_pct_threshold_final_of_pct_x,
  count(*) FILTER (list_contains(done, penultimate)) AS cnt_users_pct_threshold_avail_penultimate_of_pct_x,
  count(*) FILTER (list_contains(done, highest)) AS cnt_users_pct_threshold_avail_final_of_pct_x
FROM finishers
GROUP BY point
