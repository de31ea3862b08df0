-- Each rule with the rows of its title, and another title that differs only in case or outer spaces.
WITH titles AS (
  SELECT season_display_title AS title, count(*) AS all_rows,
    count(*) FILTER (release_model = 'Binge' AND initial_drop != intended_total) AS split_rows,
    count(*) FILTER (release_model = 'Binge' AND initial_drop != intended_total AND is_recent) AS recent_split_rows,
    count(episode_air_dt) AS aired_rows, count(episode_air_dt) FILTER (is_recent) AS recent_aired_rows
  FROM parsed_rows
  GROUP BY ALL
)
SELECT season_display_title, rule_name, listings, ifnull(all_rows, 0) AS source_rows,
  ifnull(CASE rule_name WHEN 'no_binge_cap' THEN split_rows WHEN 'use_air_date' THEN aired_rows END, 0)
    AS applicable_rows,
  ifnull(CASE rule_name WHEN 'no_binge_cap' THEN recent_split_rows WHEN 'use_air_date' THEN recent_aired_rows END, 0)
    AS lookback_rows,
  (
    SELECT min(other.title) FROM titles other
    WHERE lower(trim(other.title, ' ')) = lower(trim(season_display_title, ' ')) AND other.title != season_display_title
  ) AS similar_title
FROM (SELECT season_display_title, rule_name, count(*) AS listings FROM title_rules GROUP BY ALL)
LEFT JOIN titles ON title = season_display_title
