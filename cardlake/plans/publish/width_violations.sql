SELECT snapshot_date, column_name, value, length(rtrim(value, ' '))::INT AS value_length,
       CASE column_name WHEN 'rarity' THEN 50 ELSE 255 END AS width, count(*) AS row_count
FROM final_cards UNPIVOT (value FOR column_name IN (name, subtypes, artist, rarity, imageurl))
WHERE value_length > width
GROUP BY ALL
