SELECT request_id, term, term <> '' AS accepted FROM requests WHERE term IS NOT NULL
