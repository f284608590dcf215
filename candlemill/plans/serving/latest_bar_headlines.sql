SELECT * EXCLUDE (commit_version),
       regexp_replace(symbol, 'USDT', '') AS asset,
       regexp_replace(symbol, 'USDT', ' / USDT') AS pair_label,
       CASE WHEN isfinite("close") AND "close" <> 0 THEN format('${:,.2f}', "close")
            ELSE '$---.--' END AS price_text
FROM gold_bars
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, commit_version DESC) = 1
