WITH closes AS {{closes}}
SELECT bar.symbol, bar.window_start, ln(bar."close" / prior."close") AS log_return
FROM closes AS bar
LEFT JOIN closes AS prior
  ON prior.symbol = bar.symbol AND prior.window_start = bar.window_start - INTERVAL 1 MINUTE
