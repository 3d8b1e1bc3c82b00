SELECT id, snapshot_date, field, lag(snapshot_date) OVER days AS previous_date, lag(value) OVER days AS old_value,
       value AS new_value, snapshot_date > min(snapshot_date) OVER (PARTITION BY id, field, value) AS is_revert
FROM daily_cards UNPIVOT (value FOR field IN (name, type, manacost, subtypes, text, artist, rarity, imageurl))
WINDOW days AS (PARTITION BY id, field ORDER BY snapshot_date)
QUALIFY old_value <> new_value
