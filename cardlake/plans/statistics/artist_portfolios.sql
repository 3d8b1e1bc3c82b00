WITH credited AS (SELECT * REPLACE (coalesce(nullif(artist, ''), 'Unbekannt') AS artist) FROM printings),
painted AS (
    SELECT artist, subtype, count(DISTINCT id) AS cards
    FROM (SELECT artist, id, unnest(subtypes) AS subtype FROM credited) WHERE subtype <> '' GROUP BY ALL
)
SELECT artist, count(*) AS card_count, count(DISTINCT name) AS name_count, count(DISTINCT feed) AS feed_count,
       (SELECT first(subtype ORDER BY cards DESC, subtype) FROM painted p WHERE p.artist = c.artist) AS top_subtype,
       rank() OVER (ORDER BY count(*) DESC) AS artist_rank
FROM credited c GROUP BY artist
