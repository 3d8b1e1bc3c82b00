SELECT snapshot_date, trim(split_part(type, '—', 1), ' ') AS main_type,
       count(*) FILTER (class = 'common') AS common_cards, count(*) FILTER (class = 'uncommon') AS uncommon_cards,
       count(*) FILTER (class = 'rare') AS rare_cards,
       count(*) FILTER (class NOT IN ('common', 'uncommon', 'rare', '')) AS other_cards,
       count(*) FILTER (class = '') AS missing_cards, count(*) AS card_count
FROM (SELECT *, trim(lower(rarity), ' ') AS class FROM daily_cards)
GROUP BY snapshot_date, main_type
