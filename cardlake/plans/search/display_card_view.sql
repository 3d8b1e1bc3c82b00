SELECT name, coalesce(nullif(subtypes, ''), 'Keine Angabe') AS subtypes,
       coalesce(nullif(text, ''), 'Keine Beschreibung') AS text, coalesce(nullif(artist, ''), 'Unbekannt') AS artist,
       coalesce(nullif(rarity, ''), 'Keine Angabe') AS rarity, imageurl
FROM served_cards
