SELECT feed, snapshot_date, name, subtypes, text, artist, rarity, imageurl
FROM cleaned
JOIN (
    SELECT feed, max(snapshot_date) AS snapshot_date FROM raw_pages WHERE snapshot_date <= DATE '2024-12-29' GROUP BY feed
) USING (feed, snapshot_date)
