-- Readings that are absent from, or smaller in, the season's next window.
WITH readings AS (
  SELECT season, viewer, episode_number, days_since_premiere, max(minutes) AS reading
  FROM parsed_rows
  WHERE days_since_premiere IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT season, days_since_premiere,
    lead(days_since_premiere) OVER (PARTITION BY season ORDER BY days_since_premiere) AS next_days
  FROM readings
  GROUP BY season, days_since_premiere
)
SELECT unnest(a.season), unnest(a.viewer), a.episode_number, a.days_since_premiere, next_days,
  if(b.days_since_premiere IS NULL, 'missing', 'shrunk') AS problem, a.reading AS minutes_before,
  b.reading AS minutes_after
FROM readings a
JOIN steps s ON a.season IS NOT DISTINCT FROM s.season AND a.days_since_premiere = s.days_since_premiere
LEFT JOIN readings b ON a.season IS NOT DISTINCT FROM b.season AND a.viewer IS NOT DISTINCT FROM b.viewer
  AND a.episode_number IS NOT DISTINCT FROM b.episode_number AND b.days_since_premiere = next_days
WHERE next_days IS NOT NULL AND (b.days_since_premiere IS NULL OR b.reading < a.reading)
