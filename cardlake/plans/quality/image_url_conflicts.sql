SELECT snapshot_date, imageurl, count(*) AS name_count, sum(uses)::BIGINT AS row_count,
       first(name ORDER BY uses DESC, name) AS top_name, max(uses) AS top_rows
FROM (SELECT snapshot_date, imageurl, name, count(*) AS uses FROM final_cards GROUP BY ALL)
GROUP BY snapshot_date, imageurl HAVING count(*) > 1
