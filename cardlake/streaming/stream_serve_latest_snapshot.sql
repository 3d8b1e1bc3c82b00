SELECT feed, snapshot_date, name, subtypes, text, artist, rarity, imageurl
FROM cleaned JOIN snapshots USING (feed, snapshot_date) WHERE snapshot_date = feed_latest
