-- Gaps, aliases and unranked numbers per season.
SELECT season.*, count(DISTINCT episode) AS distinct_numbers, min(episode) AS lowest_number,
  max(episode) AS highest_number,
  try_cast(ifnull(highest_number::HUGEINT - lowest_number + 1 - distinct_numbers, 0) AS BIGINT) AS missing_numbers,
  count(DISTINCT episode) FILTER (spellings > 1) AS aliased_numbers,
  distinct_numbers - count(DISTINCT episode) FILTER (on_title_platform) AS off_platform_numbers,
  count(*) - count(episode) AS unnumbered_rows
FROM (SELECT *, count(DISTINCT episode_number) OVER (PARTITION BY season, episode) AS spellings FROM recent_rows)
GROUP BY season
