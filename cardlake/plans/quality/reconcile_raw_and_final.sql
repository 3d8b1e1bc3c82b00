WITH expected AS (SELECT snapshot_date, name, subtypes, text, artist, rarity, imageurl FROM cleaned),
missing AS (FROM expected EXCEPT ALL FROM final_cards),
surplus AS (FROM final_cards EXCEPT ALL FROM expected),
counted AS (
    SELECT snapshot_date,
           (SELECT count(*) FROM expected WHERE snapshot_date = d.snapshot_date) AS expected_rows,
           (SELECT count(*) FROM final_cards WHERE snapshot_date = d.snapshot_date) AS stored_rows,
           (SELECT count(*) FROM missing WHERE snapshot_date = d.snapshot_date) AS missing_rows,
           (SELECT count(*) FROM surplus WHERE snapshot_date = d.snapshot_date) AS surplus_rows
    FROM (SELECT snapshot_date FROM raw_pages UNION SELECT snapshot_date FROM final_cards) d
)
SELECT *, CASE WHEN snapshot_date NOT IN (SELECT snapshot_date FROM raw_pages) THEN 'no_raw'
               WHEN missing_rows = 0 AND surplus_rows = 0 THEN 'equal'
               WHEN stored_rows = 0 THEN 'no_final' ELSE 'differs' END AS state
FROM counted
