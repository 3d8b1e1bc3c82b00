SELECT place // 102 + 1 AS page_no, (place % 102 + 1)::INT AS slot_no, * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (ORDER BY name, subtypes, text, artist, rarity, imageurl) - 1 AS place FROM served_cards)
