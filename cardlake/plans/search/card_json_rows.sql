SELECT to_json(card)::VARCHAR AS card_json, * FROM served_cards card
