-- Frequent sets of completed titles, grown one title at a time by intersecting their users.
WITH RECURSIVE completed AS (
  SELECT DISTINCT season_display_title AS title, user_id
  FROM parsed_rows
  WHERE season_display_title IS NOT NULL
  QUALIFY episode = max(episode) OVER (PARTITION BY season_display_title) AND finished AND user_id IS NOT NULL
), audiences AS (
  SELECT title, list(user_id) AS members, (SELECT count(DISTINCT user_id) FROM completed) AS everyone
  FROM completed GROUP BY title
), frequent AS (
  SELECT [title] AS chosen, members, everyone FROM audiences WHERE len(members) >= 3 AND len(members) * 500 >= everyone
  UNION ALL
  SELECT list_append(chosen, title), list_intersect(f.members, a.members) AS shared, f.everyone
  FROM frequent f JOIN audiences a ON chosen[-1] < title
  WHERE len(shared) >= 3 AND len(shared) * 500 >= f.everyone
)
SELECT array_to_string(chosen, ' | ') AS titles, len(chosen) AS title_count, len(members) AS users,
  len(members) / everyone AS support
FROM frequent
