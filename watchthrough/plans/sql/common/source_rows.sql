-- The engagement rows that a run sees.
SELECT * FROM episode_engagement
