WITH moves AS (SELECT * FROM {{minute_returns}} WHERE log_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_minutes,
       corr(a.log_return, b.log_return) AS correlation
FROM moves AS a
JOIN moves AS b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY ALL
HAVING n_minutes >= 20 AND correlation >= 0.7
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
