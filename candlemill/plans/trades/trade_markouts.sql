WITH trades AS {{valid_trades}}, ticks AS (
    SELECT symbol, "timestamp" AS later_at,
           last(price ORDER BY trade_id NULLS FIRST, price) AS later_price
    FROM trades
    GROUP BY ALL
), probes AS (
    SELECT *, unnest([5, 60, 300]) AS horizon_seconds FROM trades
)
SELECT probes.symbol,
       CASE WHEN m THEN 'sell' WHEN NOT m THEN 'buy' ELSE 'unknown' END AS side,
       horizon_seconds, count(*) AS n_trades,
       count(*) FILTER (later_price > price) AS n_up,
       count(*) FILTER (later_price < price) AS n_down,
       avg(later_price / price) AS mean_ratio
FROM probes
ASOF JOIN ticks
  ON probes.symbol = ticks.symbol AND "timestamp" + to_seconds(horizon_seconds) >= later_at
WHERE later_at > "timestamp"
GROUP BY ALL
