SELECT id, snapshot_date, page_id, name, subtypes, text, artist, rarity, imageurl
FROM cleaned WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, page_id DESC, position DESC) = 1
