SELECT unnest(['json', 'parquet', 'orc', 'csv']) AS format, * FROM final_cards
