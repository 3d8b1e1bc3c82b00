SELECT run_id, url, position, card ->> 'id' AS id, card ->> 'name' AS name, card ->> 'imageUrl' AS imageurl,
       try_cast(card ->> 'symbolCount' AS DOUBLE) AS symbol_count, card ->> 'might' AS might, card ->> 'serial' AS serial,
       try_cast(card ->> 'foil' AS BOOLEAN) AS foil, try_cast(card ->> '$.printing.copies' AS BIGINT) AS copies,
       try_cast(card ->> '$.printing.sealed' AS BOOLEAN) AS sealed,
       CASE json_type(card, '$.elements')
           WHEN 'ARRAY' THEN coalesce(array_to_string(card ->> '$.elements[*]', ','), '') END AS elements,
       CASE json_type(card, '$.notes') WHEN 'ARRAY' THEN json_array_length(card, '$.notes')::INT END AS note_count,
       card ->> '$.notes[#-1].date' AS last_note_date
FROM response_cards
ANTI JOIN (
    SELECT run_id, url FROM responses, unnest(json_extract(document, '$.cards[*]')) AS cards(element)
    WHERE json_type(element) NOT IN ('OBJECT', 'NULL')
) USING (run_id, url)
