-- Households from the transitive closure of shared private devices, and their depth per season.
WITH RECURSIVE sightings AS (
  SELECT * FROM (SELECT DISTINCT device_id, user_id FROM plays WHERE device_id IS NOT NULL AND user_id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY device_id) <= 8
), related AS (
  SELECT user_id, user_id AS housemate FROM plays WHERE user_id IS NOT NULL
  UNION
  SELECT r.user_id, b.user_id
  FROM related r JOIN sightings a ON a.user_id = housemate JOIN sightings b USING (device_id)
), homes AS (
  SELECT user_id, min(housemate) AS household, count(*) AS people FROM related GROUP BY ALL
), engaged AS (
  SELECT season_id, household, people, row_number() OVER (PARTITION BY season_id, household) AS threshold_episode_n
  FROM usable_plays JOIN homes USING (user_id)
  GROUP BY season_id, household, people, episode_id
  HAVING sum(watch_seconds) >= 120
)
SELECT season_id, threshold_episode_n, count(*) AS households, sum(people)::BIGINT AS members,
  households / first(households) OVER (PARTITION BY season_id ORDER BY threshold_episode_n) AS survivorship
FROM engaged
GROUP BY 1, 2
