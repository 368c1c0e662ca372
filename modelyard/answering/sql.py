"""The questions in nested question files, stated in plain DuckDB SQL. The tests compare the job with it."""

_ARTICLES_SCHEMA = """[{"title": "VARCHAR", "paragraphs": [{"context": "VARCHAR", "qas": [{
    "id": "VARCHAR", "question": "VARCHAR", "is_impossible": "BOOLEAN",
    "answers": [{"text": "VARCHAR", "answer_start": "INTEGER"}]
}]}]}]"""

QUESTIONS = rf"""
WITH files AS MATERIALIZED (
    SELECT object_key, content,
           regexp_extract(object_key, '^qa/[^/]+/(train|dev)-(v1\.1|v2\.0)\.json$', ['subset', 'version']) AS name
    FROM bucket_objects WHERE name['subset'] <> ''
),
documents AS (
    SELECT object_key, name, from_json(try_cast(try(decode(content)) AS JSON) -> 'data', '{_ARTICLES_SCHEMA}') AS listed
    FROM files
),
articles AS (
    SELECT object_key, name, generate_subscripts(listed, 1) AS article_no, unnest(listed, max_depth := 2)
    FROM documents
),
contexts AS (
    SELECT * EXCLUDE paragraphs, generate_subscripts(paragraphs, 1) AS paragraph_no, unnest(paragraphs, max_depth := 2)
    FROM articles
),
asked AS (SELECT * EXCLUDE qas, generate_subscripts(qas, 1) AS question_no, unnest(qas, max_depth := 2) FROM contexts),
earliest AS (
    SELECT *, [answer FOR answer IN answers IF answer.text IS NOT NULL AND is_impossible IS NOT TRUE] AS usable
    FROM asked WHERE id IS NOT NULL AND question IS NOT NULL AND context IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_key, article_no, paragraph_no, question_no) = 1
)
SELECT id AS question_id, object_key, name.subset AS subset, name.version AS version, title, question, context,
       is_impossible IS TRUE AS is_impossible, coalesce([answer.text FOR answer IN usable], []) AS answers,
       usable[1].answer_start AS answer_start,
       len(regexp_extract_all(question, '[^ \t\r\n]+'))::INT AS question_words,
       len(regexp_extract_all(context, '[^ \t\r\n]+'))::INT AS context_words
FROM earliest
"""
