WITH RECURSIVE

-- Raw pages

elements AS (
    SELECT page_id, snapshot_date, feed, unnest(cards) AS card,
           unnest(range(1, len(cards) + 1))::INT AS position
    FROM raw_pages
),
raw_cards AS (
    SELECT page_id, snapshot_date, feed, position, card.* FROM elements WHERE card IS NOT NULL
),
text_cards AS (
    SELECT page_id, snapshot_date, feed, position, id,
           coalesce(name, '') AS name, coalesce(type, '') AS type, coalesce(manacost, '') AS manacost,
           coalesce(array_to_string(subtypes, ', '), '') AS subtypes, coalesce(text, '') AS text,
           coalesce(artist, '') AS artist, coalesce(rarity, '') AS rarity, coalesce(imageurl, '') AS imageurl
    FROM raw_cards
),
cleaned AS (SELECT * FROM text_cards WHERE imageurl <> ''),
printings AS (
    SELECT * FROM raw_cards WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, page_id DESC, position DESC) = 1
),
daily_cards AS (
    SELECT * FROM text_cards WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY page_id DESC, position DESC) = 1
),
snapshots AS (
    SELECT feed, snapshot_date, count(*) AS page_count,
           row_number() OVER (PARTITION BY feed ORDER BY snapshot_date) AS snapshot_no,
           max(snapshot_date) OVER (PARTITION BY feed) AS feed_latest,
           max(snapshot_date) OVER () AS latest
    FROM raw_pages GROUP BY feed, snapshot_date
),

-- API responses

link_entries AS (
    SELECT run_id, url, at_no, regexp_extract(entry, '^<([^>]*)>', 1) AS target,
           trim(regexp_extract(regexp_replace(entry, '^<[^>]*>|\b(title|type)="[^"]*"', '', 'g'),
                               ';\s*rel\s*=\s*("[^"]*"|[^;,\s]*)', 1), '"') AS rel
    FROM (
        SELECT run_id, url, unnest(entries) AS entry, unnest(range(len(entries))) AS at_no
        FROM (SELECT DISTINCT run_id, url, regexp_extract_all(link, '<[^>]*>(?:[^<"]|"[^"]*")*') AS entries FROM api_responses)
    )
),
judged_responses AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
                   WHEN NOT coalesce(json_valid(body), false) THEN 'not_json' END AS problem
    FROM (SELECT DISTINCT * FROM api_responses)
),
responses AS (
    SELECT *, CASE WHEN problem IS NULL THEN body::JSON END AS document,
           CASE WHEN problem IS NULL THEN coalesce(json_array_length(document, '$.cards'), 0)::INT END AS card_count
    FROM judged_responses
    LEFT JOIN (
        SELECT run_id, url, arg_max(target, at_no) FILTER (rel = 'next') AS next_url,
               arg_max(target, at_no) FILTER (rel = 'last') AS last_url
        FROM link_entries GROUP BY ALL
    ) USING (run_id, url)
),
response_cards AS (
    SELECT * FROM (
        SELECT run_id, url, page, fetched_at, unnest(json_extract(document, '$.cards[*]')) AS card,
               unnest(range(1, card_count + 1))::INT AS position
        FROM responses
    ) WHERE json_type(card) = 'OBJECT'
),
steps AS (
    SELECT run_id, 1 AS hop, start_url AS url, [start_url] AS seen FROM fetch_runs
    UNION ALL
    SELECT run_id, hop + 1, next_url, list_append(seen, next_url)
    FROM steps JOIN responses USING (run_id, url)
    WHERE problem IS NULL AND NOT list_contains(seen, next_url)
),
visits AS (
    SELECT run_id, hop, url, next_url, card_count, body,
           CASE WHEN page IS NULL THEN 'missing' WHEN problem IS NOT NULL THEN 'failed'
                WHEN next_url IS NULL THEN 'complete' WHEN list_contains(seen, next_url) THEN 'loop' END AS ending
    FROM steps LEFT JOIN responses USING (run_id, url)
),
good_runs AS (
    SELECT * FROM fetch_runs WHERE run_id IN (SELECT run_id FROM visits WHERE ending IN ('complete', 'loop'))
),

-- Final and served cards

measured_cards AS (
    SELECT snapshot_date, left(name, 255) AS name, left(subtypes, 255) AS subtypes, text, left(artist, 255) AS artist,
           left(rarity, 50) AS rarity, left(imageurl, 255) AS imageurl,
           greatest(length(rtrim(f.name, ' ')), length(rtrim(f.subtypes, ' ')), length(rtrim(f.artist, ' ')),
                    length(rtrim(f.imageurl, ' '))) <= 255 AND length(rtrim(f.rarity, ' ')) <= 50 AS fits
    FROM final_cards f
),
exportable AS (
    SELECT name, subtypes, text, artist, rarity, imageurl FROM measured_cards
    WHERE snapshot_date = (
        SELECT max(snapshot_date) FROM (SELECT snapshot_date FROM measured_cards GROUP BY ALL HAVING bool_and(fits))
    )
),
served_names AS (SELECT name, count(*) AS row_count FROM served_cards WHERE name IS NOT NULL GROUP BY name),

-- Search requests

requests AS (
    SELECT DISTINCT request_id, visitor_id, requested_at, term AS typed,
           regexp_replace(term, '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g') AS term
    FROM search_requests
),
searches AS (SELECT *, '%' || lower(term) || '%' AS pattern FROM requests WHERE term <> ''),
terms AS (SELECT term, pattern, count(*) AS request_count FROM searches GROUP BY ALL),
lower_terms AS (SELECT lower(term) AS term, pattern, count(*) AS request_count FROM searches GROUP BY ALL)

