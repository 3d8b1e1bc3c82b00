WITH sorted AS (
    SELECT snapshot_date, column_name, list(length(value)::INT ORDER BY length(value)) AS lengths
    FROM final_cards UNPIVOT (value FOR column_name IN (name, subtypes, text, artist, rarity, imageurl))
    GROUP BY ALL
)
SELECT snapshot_date, column_name, per_mille, lengths[(len(lengths) * per_mille + 999) // 1000] AS length_estimate,
       len(lengths) AS row_count, lengths[-1] AS max_length
FROM sorted, (VALUES (500), (900), (990), (999)) AS wanted(per_mille)
