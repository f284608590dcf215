SELECT * FROM gold_bars WHERE symbol IN (SELECT upper(symbol) FROM api_requests)
