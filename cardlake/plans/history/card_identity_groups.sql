WITH RECURSIVE looks AS (
    SELECT DISTINCT id, name, imageurl FROM raw_cards WHERE id IS NOT NULL AND name <> '' AND imageurl <> ''
),
linked AS (SELECT DISTINCT a.id, b.id AS other FROM looks a JOIN looks b USING (name, imageurl)),
ids AS (SELECT id, min(snapshot_date) AS first_seen FROM raw_cards WHERE id IS NOT NULL GROUP BY id),
reach AS (
    SELECT id, id AS member FROM ids
    UNION
    SELECT reach.id, linked.other FROM reach JOIN linked ON linked.id = reach.member
)
SELECT reach.id, min(member) AS group_id, count(*) AS group_size, min(first_seen) AS group_first_seen
FROM reach JOIN ids ON ids.id = reach.member GROUP BY reach.id
