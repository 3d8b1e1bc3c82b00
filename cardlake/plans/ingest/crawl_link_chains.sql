SELECT run_id, hop, url, next_url, ending FROM visits
