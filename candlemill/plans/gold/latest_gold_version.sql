SELECT coalesce(max(commit_version), 0) AS latest_version,
       arg_max(committed_at, commit_version) AS committed_at,
       CASE WHEN count(*) = 0 THEN 'no table' END AS error
FROM gold_commits
