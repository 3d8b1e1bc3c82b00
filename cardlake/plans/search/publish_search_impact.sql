WITH names AS (
    SELECT name, row_count IS NOT NULL AS is_old, is_new IS NOT NULL AS is_new
    FROM served_names
    FULL JOIN (
        SELECT DISTINCT name, true AS is_new FROM final_cards WHERE snapshot_date = (SELECT max(snapshot_date) FROM final_cards)
    ) USING (name)
)
SELECT term, request_count, count(*) FILTER (is_old) AS old_names, count(*) FILTER (is_new) AS new_names,
       count(*) FILTER (NOT is_new) AS lost_names, count(*) FILTER (NOT is_old) AS gained_names
FROM terms JOIN names ON lower(name) LIKE pattern ESCAPE '\'
GROUP BY term, request_count HAVING lost_names + gained_names > 0
