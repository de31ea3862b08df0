-- Users of each episode, and those with a play of a successor in the 24 hours after one of theirs.
WITH successors AS (
  SELECT a.episode_id, min(b.episode) AS next_episode
  FROM listed_episodes a JOIN listed_episodes b ON a.season_id = b.season_id AND a.episode < b.episode
  GROUP BY ALL
)
SELECT p.episode_id, count(DISTINCT p.user_id) AS users, count(DISTINCT n.user_id) AS continued_users,
  continued_users / users AS continuation_rate
FROM usable_plays p
JOIN successors USING (episode_id)
LEFT JOIN usable_plays n ON n.user_id = p.user_id AND n.season_id = p.season_id AND n.episode = next_episode
  AND n.started_at > p.started_at AND n.started_at <= p.started_at + INTERVAL 24 HOUR
GROUP BY p.episode_id
