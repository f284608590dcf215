WITH requests AS (
    SELECT request_id, upper(symbol) AS symbol, commit_version, committed_at IS NOT NULL AS is_readable
    FROM api_requests LEFT JOIN gold_commits USING (commit_version)
    WHERE endpoint = 'timetravel'
), recent AS (
    SELECT requests.*, window_start, bars.commit_version AS bar_version, "close"
    FROM requests
    LEFT JOIN gold_bars AS bars
      ON bars.symbol = requests.symbol
     AND bars.commit_version <= CASE WHEN is_readable THEN requests.commit_version END
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, bar_version DESC) <= 20
)
SELECT request_id,
       (count(window_start) OVER (PARTITION BY request_id ORDER BY window_start, bar_version))::INTEGER
           AS seq,
       symbol, commit_version,
       CASE WHEN NOT is_readable THEN 'error'
            WHEN window_start IS NULL THEN 'empty' ELSE 'success' END AS status,
       window_start, strftime(window_start, '%I:%M %p') AS "time", "close" AS price
FROM recent
