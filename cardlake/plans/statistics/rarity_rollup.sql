SELECT snapshot_date, feed, rarity, count(*) AS card_count, count(DISTINCT id) AS id_count, count(DISTINCT name) AS name_count
FROM (SELECT * REPLACE (coalesce(nullif(rarity, ''), 'Keine Angabe') AS rarity) FROM raw_cards)
GROUP BY snapshot_date, CUBE (feed, rarity)
