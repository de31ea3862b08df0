-- Engaged viewing of seasons with a known length.
SELECT r.*, total FROM engaged_rows r JOIN season_lengths s ON r.season IS NOT DISTINCT FROM s.season
