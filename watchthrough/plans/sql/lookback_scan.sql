-- Source rows from the cutoff on.
SELECT source_rows.* FROM source_rows, settings WHERE series_premiere_dt >= cutoff
