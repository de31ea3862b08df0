-- Shared users of every two titles.
WITH starts AS (
  SELECT *, count(*) OVER (PARTITION BY title) AS users, count(DISTINCT user_id) OVER () AS everyone
  FROM (
    SELECT DISTINCT season_display_title AS title, user_id
    FROM parsed_rows
    WHERE engaged AND user_id IS NOT NULL AND season_display_title IS NOT NULL
  )
)
SELECT a.title AS title_a, b.title AS title_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
  shared_users / (users_a + users_b - shared_users) AS jaccard, shared_users * a.everyone / (users_a * users_b) AS lift
FROM starts a JOIN starts b ON a.user_id = b.user_id AND a.title < b.title
GROUP BY 1, 2, 3, 4, a.everyone
