SELECT card.id, card.name, card.artist, card.type, card.manacost, card.rarity,
       year(snapshot_date)::INT AS partition_year, month(snapshot_date)::INT AS partition_month,
       day(snapshot_date)::INT AS partition_day
FROM elements
