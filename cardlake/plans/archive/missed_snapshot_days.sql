WITH expected AS (
    SELECT feed, latest, first_date + unnest(generate_series(0, latest - first_date))::INT AS snapshot_date
    FROM (SELECT feed, latest, min(snapshot_date) AS first_date FROM snapshots GROUP BY ALL)
),
missed AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY feed ORDER BY snapshot_date))::INT AS stretch
    FROM expected ANTI JOIN snapshots USING (feed, snapshot_date)
)
SELECT feed, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS missed_days,
       bool_or(snapshot_date = latest) AS still_open
FROM missed GROUP BY feed, stretch
