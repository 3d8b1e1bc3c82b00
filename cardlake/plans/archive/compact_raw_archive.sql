SELECT page_id, snapshot_date, feed, landed_at, len(cards)::INT AS element_count,
       coalesce(card_count, 0)::INT AS card_count, coalesce(subtype_count, 0)::BIGINT AS subtype_count,
       coalesce(text_length, 0)::BIGINT AS text_length
FROM raw_pages
LEFT JOIN (
    SELECT page_id, count(*) AS card_count, sum(len(subtypes)) AS subtype_count, sum(length(text)) AS text_length
    FROM raw_cards GROUP BY page_id
) USING (page_id)
