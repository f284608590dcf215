SELECT max(commit_version) FROM gold_commits WHERE committed_at < TIMESTAMPTZ '2025-03-06 00:00:00+00'
