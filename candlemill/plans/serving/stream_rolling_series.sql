WITH offers AS (
    SELECT DISTINCT symbol, commit_version,
           max({'window_start': window_start, 'version': commit_version, 'price': "close"}) OVER so_far
               AS bar
    FROM gold_bars
    WHERE symbol IS NOT NULL
    WINDOW so_far AS (PARTITION BY symbol ORDER BY commit_version)
    QUALIFY count(*) OVER so_far >= 2
), points AS (
    SELECT *, strftime(bar.window_start, '%I:%M %p') AS "time"
    FROM offers
    WHERE bar.price <> 0 AND NOT isnan(bar.price)
    QUALIFY "time" IS DISTINCT FROM lag("time") OVER (PARTITION BY symbol ORDER BY commit_version)
), recent AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY commit_version DESC) <= 20
)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY commit_version))::INTEGER AS seq,
       bar.window_start, "time", bar.price
FROM recent
