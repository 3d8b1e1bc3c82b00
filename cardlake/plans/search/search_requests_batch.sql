WITH answers AS (
    SELECT *, (row_number() OVER (PARTITION BY pattern ORDER BY name, subtypes, text, artist, rarity, imageurl))::INT AS hit_no
    FROM (SELECT DISTINCT pattern FROM searches) JOIN served_cards ON lower(name) LIKE pattern ESCAPE '\'
    QUALIFY hit_no <= 102
)
SELECT request_id, hit_no, term, name, subtypes, text, artist, rarity, imageurl FROM searches JOIN answers USING (pattern)
