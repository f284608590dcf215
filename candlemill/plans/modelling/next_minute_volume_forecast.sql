WITH bars AS {{volumes}}, pairs AS (
    SELECT bar.symbol, ln(prior.total_volume) AS x, ln(bar.total_volume) AS y,
           bar.window_start < TIMESTAMPTZ '2025-03-06 00:00:00+00' AS is_training
    FROM bars AS bar
    JOIN bars AS prior
      ON prior.symbol = bar.symbol AND prior.window_start = bar.window_start - INTERVAL 1 MINUTE
), lines AS (
    SELECT symbol, count(*) AS n_train, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs
    WHERE is_training
    GROUP BY symbol
    HAVING n_train >= 10 AND min(x) < max(x)
)
SELECT symbol, n_train, count(*) FILTER (NOT is_training) AS n_test, intercept, slope,
       sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT is_training)) AS rmse,
       sqrt(avg((y - x) ** 2) FILTER (NOT is_training)) AS naive_rmse
FROM lines JOIN pairs USING (symbol)
GROUP BY symbol, n_train, intercept, slope
