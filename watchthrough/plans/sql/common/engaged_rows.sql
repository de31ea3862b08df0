-- Recent engaged viewing of numbered episodes by known users in known windows.
SELECT * FROM recent_rows
WHERE engaged AND user_id IS NOT NULL AND days_since_premiere IS NOT NULL AND episode IS NOT NULL
