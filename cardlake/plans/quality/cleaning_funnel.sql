SELECT feed, snapshot_date, count(*) AS page_count, count(*) FILTER (coalesce(len(cards), 0) = 0) AS empty_pages,
       coalesce(sum(len(cards)), 0)::BIGINT AS element_count,
       coalesce(sum(len([c FOR c IN cards IF c IS NULL])), 0)::BIGINT AS null_cards,
       coalesce(sum(len([c FOR c IN cards IF c IS NOT NULL AND c.imageurl IS NULL])), 0)::BIGINT AS null_images,
       coalesce(sum(len([c FOR c IN cards IF c.imageurl = ''])), 0)::BIGINT AS empty_images,
       coalesce(sum(len([c FOR c IN cards IF c.imageurl <> ''])), 0)::BIGINT AS kept_cards
FROM raw_pages GROUP BY feed, snapshot_date
