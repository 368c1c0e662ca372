"""Data versioning: commit diffs for data repos, and snapshots of tables with a transaction log."""
