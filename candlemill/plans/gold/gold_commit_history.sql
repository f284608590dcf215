WITH bars AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, window_start ORDER BY commit_version) AS nth_of_bar,
           row_number() OVER (PARTITION BY symbol ORDER BY commit_version) AS nth_of_symbol
    FROM gold_bars
)
SELECT commit_version, committed_at,
       count(window_start) AS bars_added,
       count(*) FILTER (nth_of_bar > 1) AS bars_repeated,
       (sum(count(window_start)) OVER so_far)::BIGINT AS total_bars,
       (sum(count(symbol) FILTER (nth_of_symbol = 1)) OVER so_far)::BIGINT AS total_symbols,
       max(max(window_start)) OVER so_far AS newest_window_start
FROM gold_commits FULL JOIN bars USING (commit_version)
GROUP BY commit_version, committed_at
WINDOW so_far AS (ORDER BY commit_version)
QUALIFY committed_at IS NOT NULL
