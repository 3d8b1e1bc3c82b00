WITH starts AS (
    SELECT *, (name, type, manacost, subtypes, text, artist, rarity, imageurl) AS content FROM daily_cards
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY snapshot_date)
)
SELECT id, (row_number() OVER versions)::INT AS version_no, snapshot_date AS valid_from,
       lead(snapshot_date) OVER versions AS valid_to, name, type, manacost, subtypes, text, artist, rarity, imageurl
FROM starts WINDOW versions AS (PARTITION BY id ORDER BY snapshot_date)
