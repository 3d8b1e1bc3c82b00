SELECT *, false AS backfilled FROM final_cards
UNION ALL
SELECT snapshot_date, name, subtypes, text, artist, rarity, imageurl, true
FROM cleaned ANTI JOIN final_cards USING (snapshot_date)
