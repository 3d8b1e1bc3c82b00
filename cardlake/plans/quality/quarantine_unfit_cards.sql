WITH judged AS (
    SELECT *, concat_ws(',',
               CASE WHEN length(rtrim(card.artist, ' ')) > 255 THEN 'artist' END,
               CASE WHEN length(rtrim(card.imageurl, ' ')) > 255 THEN 'imageurl' END,
               CASE WHEN length(rtrim(card.name, ' ')) > 255 THEN 'name' END,
               CASE WHEN length(rtrim(card.rarity, ' ')) > 50 THEN 'rarity' END,
               CASE WHEN length(rtrim(array_to_string(card.subtypes, ', '), ' ')) > 255 THEN 'subtypes' END
           ) AS wide,
           CASE WHEN card IS NULL THEN 'no_card' WHEN coalesce(card.imageurl, '') = '' THEN 'no_image'
                WHEN wide <> '' THEN 'too_wide' END AS reason
    FROM elements
)
SELECT page_id, position, snapshot_date, feed, card.id, card.name, reason,
       CASE WHEN reason = 'too_wide' THEN wide ELSE '' END AS wide_columns
FROM judged WHERE reason IS NOT NULL
