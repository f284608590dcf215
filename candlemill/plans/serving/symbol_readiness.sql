SELECT symbol, count(window_start) AS n_bars, n_bars >= 2 AS ready, n_bars >= 10 AS scorable
FROM gold_bars
FULL JOIN (SELECT DISTINCT upper(symbol) AS symbol FROM feed_subscriptions) USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY symbol
