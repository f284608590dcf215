SELECT * FROM gold_bars WHERE commit_version <= {{cutoff_version}}
