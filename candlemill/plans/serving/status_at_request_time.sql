WITH requests AS (
    SELECT request_id, upper(symbol) AS symbol,
           (SELECT max(gold_commits.commit_version) FROM gold_commits WHERE committed_at <= requested_at)
               AS visible_version
    FROM api_requests
    WHERE endpoint = 'status'
)
SELECT request_id, requests.symbol, visible_version, count(commit_version) AS n_bars,
       CASE WHEN n_bars >= 2 THEN 'ready' ELSE 'waiting' END AS status,
       CASE WHEN n_bars >= 2 THEN max(bars.window_start) END AS window_start,
       CASE WHEN n_bars >= 2 THEN last(bars."close" ORDER BY bars.window_start, commit_version) END
           AS "close"
FROM requests
LEFT JOIN gold_bars AS bars ON bars.symbol = requests.symbol AND commit_version <= visible_version
GROUP BY request_id, requests.symbol, visible_version
