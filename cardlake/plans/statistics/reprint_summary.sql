SELECT name, count(*) AS printing_count, count(DISTINCT feed) AS feed_count,
       count(DISTINCT nullif(artist, '')) AS artist_count, count(DISTINCT nullif(text, '')) AS text_count,
       coalesce(string_agg(DISTINCT rarity, ', ' ORDER BY rarity) FILTER (rarity <> ''), '') AS rarities,
       count(*) FILTER (imageurl <> '') AS with_image
FROM printings WHERE name <> '' GROUP BY name HAVING count(*) > 1
