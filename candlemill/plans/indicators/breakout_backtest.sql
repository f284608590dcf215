WITH published AS (
    FROM gold_bars WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY commit_version) = 1
), signals AS (
    SELECT symbol, lead(window_start) OVER later AS filled_at, lead("open") OVER later AS price,
           arg_max("close", window_start) OVER (PARTITION BY symbol) AS last_close,
           CASE WHEN count(*) OVER recent < 20 THEN NULL
                WHEN "close" > max("close") OVER recent THEN true
                WHEN "close" < min("close") OVER recent THEN false END AS buys
    FROM published
    WHERE isfinite("open") AND "open" > 0 AND isfinite("close") AND "close" > 0
    WINDOW later AS (PARTITION BY symbol ORDER BY window_start),
           recent AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), fills AS (
    FROM signals WHERE buys IS NOT NULL AND filled_at IS NOT NULL
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY symbol ORDER BY filled_at)
), positions AS (
    SELECT symbol, filled_at AS entered_at, price AS entry_price,
           lead(filled_at) OVER in_turn AS exited_at, lead(price) OVER in_turn AS exit_price,
           coalesce(exit_price, last_close) / price AS growth
    FROM fills
    WINDOW in_turn AS (PARTITION BY symbol ORDER BY filled_at)
    QUALIFY buys
)
SELECT *, product(growth) OVER (PARTITION BY symbol ORDER BY entered_at) AS equity FROM positions
