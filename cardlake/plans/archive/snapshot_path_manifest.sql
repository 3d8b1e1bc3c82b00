SELECT snapshot_date, year(snapshot_date)::INT AS partition_year, month(snapshot_date)::INT AS partition_month,
       day(snapshot_date)::INT AS partition_day,
       strftime(snapshot_date, 'raw/%Y/%m/%d/cards_%Y-%m-%d.json') AS raw_path,
       strftime(snapshot_date, 'final/%Y/%m/%d') AS final_path,
       count(DISTINCT feed) AS feed_count, count(*) AS page_count,
       coalesce(sum(len(list_filter(cards, lambda card: card IS NOT NULL))), 0)::BIGINT AS card_count,
       count(*) FILTER (landed_at::DATE > snapshot_date) AS late_pages
FROM raw_pages GROUP BY snapshot_date
