-- The enclosing query's `bars` against its `trades`.
WITH kept AS (
    FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY commit_version DESC) = 1
), minutes AS (
    SELECT coalesce(kept.symbol, rebuilt.symbol) AS symbol,
           coalesce(kept.window_start, rebuilt.window_start)::DATE AS bar_date,
           CASE WHEN kept.window_start IS NULL THEN 'missing'
                WHEN rebuilt.window_start IS NULL THEN 'unverified'
                WHEN [kept."open", kept.high, kept.low, kept."close"] IS DISTINCT FROM
                     [rebuilt."open", rebuilt.high, rebuilt.low, rebuilt."close"] THEN 'differing'
                WHEN kept.total_volume IS NOT DISTINCT FROM rebuilt.total_volume THEN 'matching'
                WHEN abs(kept.total_volume / rebuilt.total_volume - 1) < 1e-9 THEN 'matching'
                ELSE 'differing' END AS outcome
    FROM kept
    FULL JOIN {{minute_bars}} AS rebuilt
        ON kept.symbol IS NOT DISTINCT FROM rebuilt.symbol AND kept.window_start = rebuilt.window_start
)
SELECT symbol, bar_date,
       count(*) FILTER (outcome = 'matching') AS n_matching,
       count(*) FILTER (outcome = 'differing') AS n_differing,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'unverified') AS n_unverified
FROM minutes
GROUP BY symbol, bar_date
