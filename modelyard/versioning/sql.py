"""Reference DuckDB queries that detect commit changes by comparing full file contents. Used to verify jobs in tests."""

CHANGED_FILES = """
WITH commits AS (
    SELECT *, lag(commit_no) OVER (PARTITION BY repo ORDER BY commit_no) AS previous
    FROM (SELECT DISTINCT repo, commit_no FROM repo_files)
),
files AS (SELECT repo, commit_no, path, coalesce(content, ''::BLOB) AS content FROM repo_files WHERE file_type = 'FILE')
SELECT f.repo, f.commit_no, f.path, if(o.path IS NULL, 'added', 'modified') AS change,
       octet_length(f.content) AS size, md5(f.content) AS md5
FROM files f
JOIN commits c USING (repo, commit_no)
LEFT JOIN files o ON o.repo = f.repo AND o.commit_no = c.previous AND o.path = f.path
WHERE f.content IS DISTINCT FROM o.content
"""

COMMIT_LEDGER = f"""
SELECT *, if(changed_files > 0, 'run', 'no_data') AS status,
       if(changed_files > 0, count(*) FILTER (changed_files > 0) OVER (PARTITION BY repo ORDER BY commit_no), NULL)::INT
           AS run_no
FROM (
    SELECT repo, commit_no, count(path) AS changed_files, coalesce(sum(size), 0)::BIGINT AS changed_bytes,
           count(*) FILTER (contains(path, 'dog')) AS dogs, count(*) FILTER (NOT contains(path, 'dog')) AS cats
    FROM (SELECT DISTINCT repo, commit_no FROM repo_files) LEFT JOIN ({CHANGED_FILES}) USING (repo, commit_no)
    GROUP BY ALL
)
"""
