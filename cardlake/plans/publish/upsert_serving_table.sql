WITH incoming AS (
    SELECT name, subtypes, text, artist, rarity, imageurl FROM measured_cards WHERE fits
    QUALIFY row_number() OVER (
        PARTITION BY name, imageurl ORDER BY snapshot_date DESC, subtypes DESC, text DESC, artist DESC, rarity DESC
    ) = 1
)
SELECT *, 'replaced' AS action FROM incoming SEMI JOIN served_cards USING (name, imageurl)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN served_cards USING (name, imageurl)
UNION ALL
SELECT *, 'kept' FROM served_cards ANTI JOIN incoming USING (name, imageurl)
