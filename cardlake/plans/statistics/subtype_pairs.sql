WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY subtype) AS cards
    FROM (SELECT DISTINCT id, unnest(subtypes) AS subtype FROM printings) WHERE subtype <> ''
)
SELECT a.subtype AS subtype_a, b.subtype AS subtype_b, count(*) AS pair_cards, a.cards AS cards_a, b.cards AS cards_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT id) FROM held) / (a.cards::DOUBLE * b.cards) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.subtype < b.subtype
GROUP BY a.subtype, b.subtype, a.cards, b.cards
