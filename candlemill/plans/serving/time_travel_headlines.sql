WITH asked AS (
    SELECT request_id, upper(symbol) AS symbol, commit_version,
           CASE WHEN commit_version IS NULL THEN 'no_version'
                WHEN NOT EXISTS (FROM gold_commits) THEN 'no_table'
                WHEN commit_version NOT IN (SELECT commit_version FROM gold_commits) THEN 'unknown_version'
           END AS reason
    FROM api_requests
    WHERE endpoint = 'timetravel'
)
SELECT request_id, asked.symbol, asked.commit_version,
       CASE WHEN reason IS NOT NULL THEN 'error' WHEN window_start IS NULL THEN 'empty' ELSE 'success'
       END AS status,
       window_start, "close" AS price, reason,
       CASE reason
           WHEN 'no_version' THEN 'The request names no version'
           WHEN 'no_table' THEN 'Version ' || asked.commit_version || ' cannot be read: there is no table'
           WHEN 'unknown_version' THEN 'Version ' || asked.commit_version
               || ' cannot be read: it is not among the table''s versions, '
               || (SELECT min(commit_version) || ' to ' || max(commit_version) FROM gold_commits)
       END AS message
FROM asked
LEFT JOIN gold_bars AS bars
    ON reason IS NULL AND bars.symbol = asked.symbol AND bars.commit_version <= asked.commit_version
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, bars.commit_version DESC) = 1
