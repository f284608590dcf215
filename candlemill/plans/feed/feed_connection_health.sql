WITH frames AS (
    SELECT *, (event ->> '$.e') IS NOT DISTINCT FROM 'trade' AS is_trade,
           epoch_us(received_at)
               - epoch_us(lag(received_at) OVER (PARTITION BY connection_id ORDER BY received_at)) AS silence
    FROM {{frames}}
), subscribed AS (
    SELECT connection_id, count(DISTINCT symbol) AS symbols FROM feed_subscriptions GROUP BY ALL
)
SELECT connection_id,
       coalesce(any_value(symbols), 0) AS n_symbols,
       count(frame_id) AS n_frames,
       count(frame_id) FILTER (reason IS NULL AND is_trade) AS n_trades,
       count(frame_id) FILTER (reason IS NULL AND NOT is_trade) AS n_other,
       count(reason) AS n_rejected,
       max(silence) // 1000 AS longest_silence_ms
FROM frames FULL JOIN subscribed USING (connection_id)
GROUP BY connection_id
