SELECT * FROM served_cards WHERE lower(name) LIKE '%ring%'
