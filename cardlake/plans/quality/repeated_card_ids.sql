SELECT feed, snapshot_date, id, count(*) AS copy_count, count(DISTINCT page_id) AS page_count,
       min(page_id) AS first_page_id,
       count(DISTINCT (name, type, manacost, subtypes, text, artist, rarity, imageurl)) AS variant_count
FROM raw_cards WHERE id IS NOT NULL
GROUP BY feed, snapshot_date, id HAVING count(*) > 1
