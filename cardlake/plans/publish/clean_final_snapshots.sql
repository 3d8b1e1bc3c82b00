SELECT snapshot_date, name, subtypes, text, artist, rarity, imageurl FROM cleaned
