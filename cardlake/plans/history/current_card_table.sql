SELECT id, feed, name, type, manacost, subtypes, text, artist, rarity, imageurl,
       min(snapshot_date) OVER card AS first_seen, snapshot_date AS last_seen, count(*) OVER card AS days_seen,
       snapshot_date = feed_latest AS is_listed
FROM daily_cards JOIN snapshots USING (feed, snapshot_date)
WINDOW card AS (PARTITION BY id)
QUALIFY snapshot_date = max(snapshot_date) OVER card
