-- Each user's minutes of an episode and window in both feeds, counted by how they compare.
WITH delivered AS (
  SELECT item, sum(minutes) AS minutes
  FROM (
    SELECT struct_pack(season, days_since_premiere, user_id, episode_number) AS item, viewer,
      greatest(max(minutes), 0) AS minutes
    FROM parsed_rows
    WHERE user_id IS NOT NULL AND days_since_premiere IS NOT NULL
    GROUP BY ALL
  )
  GROUP BY item
), logged AS (
  SELECT struct_pack(season := struct_pack(season_display_title, series_display_title, season_number),
      days_since_premiere, user_id, episode_number) AS item,
    sum(episode_watch_minutes) AS minutes
  FROM build_engagement_snapshots
  GROUP BY ALL
), items AS (
  SELECT unnest(coalesce(d.item, l.item), recursive := true), d.minutes AS sent, l.minutes AS played
  FROM delivered d FULL JOIN logged l ON d.item IS NOT DISTINCT FROM l.item
)
SELECT season_display_title, series_display_title, season_number, days_since_premiere,
  count(*) FILTER (round(abs(sent - played), 6) <= 1) AS agreeing,
  count(*) FILTER (round(abs(sent - played), 6) > 1) AS differing,
  count(*) FILTER (played IS NULL) AS delivered_only, count(*) FILTER (sent IS NULL) AS logged_only,
  coalesce(sum(sent), 0) AS delivered_minutes, coalesce(sum(played), 0) AS logged_minutes
FROM items
GROUP BY ALL
