"""Reference DuckDB SQL for version resolution, drift and outliers. The tests compare job output with these queries."""

from modelyard.lifecycle.sql import MODEL_VERSIONS

SERVING_VERSIONS = f"""
WITH choices AS (
    SELECT request_id, count(v.version) AS available,
           if(r.version_name IS NULL, max(v.version), min(v.version) FILTER (v.version_name = r.version_name))
               AS chosen,
           if(r.version_name IS NULL, arg_max(v.uuid, v.version),
              arg_min(v.uuid, v.version) FILTER (v.version_name = r.version_name)) AS uuid
    FROM serving_requests r
    LEFT JOIN ({MODEL_VERSIONS}) v ON v.model_name = r.model_name
      AND epoch_us(v.registered_at) <= epoch_us(r.received_at)
    GROUP BY request_id, r.version_name
)
SELECT request_id, CASE WHEN available = 0 THEN 'no_model' WHEN chosen IS NULL THEN 'no_version'
       ELSE 'ok' END AS status,
       chosen AS version, uuid
FROM choices
"""

_FOUR_NUMBERS_PATTERN = r"\[[-+.0-9eE]+(,[-+.0-9eE]+){3}\]"

# If a body contains a duplicate JSON key, the last value is used.
_BATCHES_CTE = rf"""
WITH RECURSIVE bodies AS (
    SELECT DISTINCT request_id, model_name, make_timestamp(epoch_us(received_at)) AS arrival,
           try_cast(body AS JSON) AS document
    FROM serving_requests WHERE task = 'flowers'
),
members AS (
    SELECT *, json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), 'instances')] AS member
    FROM bodies
),
measured AS (
    SELECT request_id, model_name, arrival, member::DOUBLE[][] AS listed, arrival < '2025-03-08' AS is_reference
    FROM members WHERE regexp_full_match(member, '\[{_FOUR_NUMBERS_PATTERN}(,{_FOUR_NUMBERS_PATTERN})*\]')
),
reference AS (SELECT unnest(listed) AS features FROM measured WHERE is_reference),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY arrival, request_id) - 1 AS place
    FROM measured WHERE NOT is_reference
),
complete AS (
    SELECT *, place // 4 AS batch_no FROM numbered QUALIFY count(*) OVER (PARTITION BY model_name, batch_no) = 4
),
watched AS (
    SELECT request_id, (generate_subscripts(listed, 1) - 1)::INT AS instance_no, model_name, batch_no, place,
           unnest(listed) AS features
    FROM complete
)"""

_DRIFT_TESTS_CTE = f"""{_BATCHES_CTE},
both_samples AS (
    SELECT model_name, batch_no, ours, (generate_subscripts(features, 1) - 1)::INT AS feature_no,
           unnest(features) AS value
    FROM (SELECT model_name, batch_no, features, 1 AS ours FROM watched
          UNION ALL SELECT *, 0 FROM (SELECT DISTINCT model_name, batch_no FROM watched), reference)
),
gaps AS (
    SELECT model_name, batch_no, feature_no, sum(ours) OVER test AS n, sum(1 - ours) OVER test AS m,
           abs(sum(ours) OVER up_to / n - sum(1 - ours) OVER up_to / m) AS gap
    FROM both_samples
    WINDOW test AS (PARTITION BY model_name, batch_no, feature_no),
           up_to AS (PARTITION BY model_name, batch_no, feature_no ORDER BY value)
),
tests AS (
    SELECT model_name, batch_no, feature_no, n::BIGINT AS instances, max(gap) AS distance,
           max(gap) > 1.593 * sqrt((n + m) / (n * m)) AS drift
    FROM gaps WHERE m > 0 GROUP BY model_name, batch_no, feature_no, n, m
)"""

DRIFT_TESTS = f"{_DRIFT_TESTS_CTE} FROM tests"

DRIFT_RESULTS = f"""{_DRIFT_TESTS_CTE}
FROM (SELECT model_name, batch_no, arg_min(request_id, place) AS first_request_id,
             arg_max(request_id, place) AS last_request_id
      FROM complete GROUP BY ALL)
JOIN (SELECT model_name, batch_no, instances, max(distance) AS max_distance,
             count_if(drift)::INT AS drifted_features, bool_or(drift) AS drift
      FROM tests GROUP BY ALL) USING (model_name, batch_no)
"""

# Gaussian elimination: each step scores the first remaining feature and regresses it out of the others.
OUTLIER_SCORES = f"""{_BATCHES_CTE},
moments AS (
    SELECT list(mean ORDER BY i) AS mean, list(covariances ORDER BY i) AS matrix
    FROM (SELECT i, any_value(mean) AS mean, list(covariance ORDER BY j) AS covariances
          FROM (SELECT i, j, avg(features[i]) AS mean, covar_samp(features[i], features[j]) AS covariance
                FROM reference, range(1, 5) one(i), range(1, 5) other(j) GROUP BY i, j HAVING count(*) > 4)
          GROUP BY i)
),
eliminated AS (
    SELECT request_id, instance_no, model_name, batch_no, 0::DOUBLE AS score,
           [features[i] - mean[i] FOR i IN range(1, 5)] AS offsets, matrix,
           [matrix[i][i] FOR i IN range(1, 5)] AS variances
    FROM watched, moments
    UNION ALL
    SELECT request_id, instance_no, model_name, batch_no, score + offsets[1] ** 2 / matrix[1][1],
           [offsets[i] - matrix[i][1] * offsets[1] / matrix[1][1] FOR i IN range(2, len(offsets) + 1)],
           [[matrix[i][j] - matrix[i][1] * matrix[1][j] / matrix[1][1] FOR j IN range(2, len(offsets) + 1)]
            FOR i IN range(2, len(offsets) + 1)],
           variances[2:]
    FROM eliminated WHERE matrix[1][1] > 1e-12 * variances[1]
)
SELECT request_id, instance_no, model_name, batch_no, score, score > 18.467 AS outlier
FROM eliminated WHERE len(offsets) = 0
"""
