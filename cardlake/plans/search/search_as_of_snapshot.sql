WITH dated AS (
    SELECT request_id, pattern, snapshot_date
    FROM searches ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM final_cards) ON requested_at::DATE >= snapshot_date
),
found AS (
    SELECT pattern, snapshot_date, sum(uses) AS uses
    FROM (SELECT DISTINCT pattern, snapshot_date FROM dated)
    JOIN (SELECT snapshot_date, name, count(*) AS uses FROM final_cards GROUP BY ALL) USING (snapshot_date)
    WHERE lower(name) LIKE pattern ESCAPE '\'
    GROUP BY ALL
)
SELECT request_id, snapshot_date, coalesce(uses, 0)::BIGINT AS match_rows, least(match_rows, 102)::INT AS shown_rows
FROM dated LEFT JOIN found USING (pattern, snapshot_date)
