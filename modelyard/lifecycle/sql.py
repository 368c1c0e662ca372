"""DuckDB SQL reference implementations of the lifecycle jobs, used by the tests to verify job output."""

_RUNS_CTE = """
WITH RECURSIVE listed AS (
    SELECT experiment_id, try_cast(config AS JSON) AS settings, unnest(checkpoints, recursive := true),
           generate_subscripts(checkpoints, 1) AS place
    FROM experiments
),
parsed AS (
    SELECT *, if(json_type(settings, '$.searcher.metric') = 'VARCHAR', settings ->> '$.searcher.metric', NULL)
           AS metric_name,
           try_cast(validation AS JSON) AS record, json_extract(try_cast(hparams AS JSON), '$.learning_rate') AS rate,
           json_extract(
               if(json_exists(record, '$.metrics.validation_metrics'),
                  json_extract(record, '$.metrics.validation_metrics'),
                  json_extract(record, '$.metrics.validationMetrics')),
               '/' || replace(replace(metric_name, '~', '~0'), '/', '~1')) AS measured
    FROM listed WHERE uuid IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY experiment_id, uuid)
),
measures AS (
    SELECT experiment_id, uuid, trial_id, batches, make_timestamp(epoch_us(reported_at)) AS reported_at, metric_name,
           json_extract(settings, '$.searcher.smaller_is_better')::VARCHAR IS DISTINCT
           FROM 'false' AS smaller_is_better,
           CASE WHEN json_type(measured) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN nullif(measured::DOUBLE, 'NaN') END AS metric,
           CASE WHEN json_type(rate) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN nullif(rate::DOUBLE, 'NaN') END AS learning_rate
    FROM parsed
),
tops AS (
    SELECT experiment_id, uuid, trial_id, metric_name, smaller_is_better, metric, learning_rate,
           count(*) OVER (PARTITION BY experiment_id) AS candidates
    FROM measures WHERE metric IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY if(smaller_is_better, metric, -metric), reported_at NULLS LAST, uuid) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ended_at, experiment_id)::INT AS version
    FROM experiments JOIN tops USING (experiment_id)
    WHERE state = 'COMPLETED' AND model_name IS NOT NULL AND ended_at IS NOT NULL
)
"""

CHECKPOINT_METRICS = _RUNS_CTE + "FROM measures"
TOP_CHECKPOINTS = _RUNS_CTE + "FROM tops"

CHECKPOINT_RETENTION = f"""{_RUNS_CTE}
SELECT *, trial_best OR trial_latest AS keep
FROM (
    SELECT experiment_id, uuid, trial_id,
           metric IS NOT NULL AND row_number() OVER (
               PARTITION BY experiment_id, trial_id
               ORDER BY if(smaller_is_better, metric, -metric) NULLS LAST, reported_at NULLS LAST, uuid) = 1
                   AS trial_best,
           row_number() OVER (
               PARTITION BY experiment_id, trial_id
               ORDER BY reported_at DESC NULLS LAST, batches DESC NULLS LAST, uuid) = 1 AS trial_latest
    FROM measures
)
"""

MODEL_VERSIONS = f"""{_RUNS_CTE}
SELECT model_name, version, experiment_id, uuid, metric, make_timestamp(epoch_us(ended_at)) AS registered_at,
       commit_id AS version_name, 'Job_id/commit_id = ' || commit_id AS notes,
       first_value(repo) OVER (PARTITION BY model_name ORDER BY version) AS model_repo
FROM runs
"""

LATEST_VERSIONS = f"""
SELECT v.* EXCLUDE (model_repo), repo FROM ({MODEL_VERSIONS}) v JOIN experiments USING (experiment_id)
QUALIFY version = max(version) OVER (PARTITION BY v.model_name)
"""

PROMOTION_DECISIONS = f"""{_RUNS_CTE},
walk AS (
    SELECT experiment_id, model_name, version AS turn, metric, NULL::DOUBLE AS previous_metric, metric AS reigning,
           1 AS promotions
    FROM runs WHERE version = 1
    UNION ALL
    SELECT r.experiment_id, r.model_name, r.version, r.metric, w.reigning,
           if(r.smaller_is_better, least(r.metric, w.reigning), greatest(r.metric, w.reigning)),
           w.promotions + if(r.smaller_is_better, r.metric < w.reigning, r.metric > w.reigning)::INT
    FROM walk w JOIN runs r ON r.model_name = w.model_name AND r.version = w.turn + 1
)
SELECT experiment_id, model_name, metric, previous_metric, if(reigning = previous_metric, 'no', 'yes') AS decision,
       if(reigning = previous_metric, NULL, promotions) AS version
FROM walk
"""

DEPLOY_DECISIONS = f"""{_RUNS_CTE}
SELECT experiment_id, model_name, metric,
       min(metric) OVER (PARTITION BY model_name ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS last_best,
       if(last_best IS NULL OR metric < last_best, 'deploy', 'failure') AS decision
FROM runs
"""

DEPLOYMENTS = f"""{_RUNS_CTE}
SELECT model_name, experiment_id, commit_id AS version_name, repo, uuid, commit_id[:5] AS detector_name,
       count(*) OVER (PARTITION BY model_name) AS rollouts
FROM runs WHERE commit_id IS NOT NULL QUALIFY version = max(version) OVER (PARTITION BY model_name)
"""

WARM_STARTS = f"""{_RUNS_CTE}
SELECT e.experiment_id, e.model_name, if(r.version IS NULL, 'new', 'continue') AS mode, r.version AS base_version,
       r.experiment_id AS parent_id, r.uuid AS checkpoint_uuid,
       list_filter([e.repo, e.commit_id], lambda label: label IS NOT NULL) AS labels
FROM experiments e
LEFT JOIN runs r ON r.model_name = e.model_name AND r.ended_at <= e.started_at AND r.experiment_id <> e.experiment_id
WHERE e.model_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.experiment_id ORDER BY r.version DESC) = 1
"""

EXPERIMENT_ANCESTRY = """
WITH RECURSIVE links AS (
    SELECT child.experiment_id, child.forked_from, parent.experiment_id AS parent_id
    FROM experiments child
    LEFT JOIN experiments parent ON parent.experiment_id = child.forked_from
      AND parent.experiment_id < child.experiment_id
),
walk AS (
    SELECT experiment_id, experiment_id AS root_id, 0 AS depth, forked_from IS NOT NULL AS broken
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.experiment_id, root_id, depth + 1, broken FROM walk JOIN links ON links.parent_id = walk.experiment_id
)
SELECT experiment_id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS family_size, broken FROM walk
"""

SUBMISSION_CHECKS = f"""{_RUNS_CTE},
logs AS (
    SELECT object_key,
           try_cast(regexp_extract(content::VARCHAR, 'Created experiment ([0-9]+)', 1) AS BIGINT) AS experiment_id
    FROM bucket_objects WHERE starts_with(object_key, 'submits/')
)
SELECT object_key, experiment_id, state, metric, coalesce(metric > 0, false) AS passed
FROM logs LEFT JOIN experiments USING (experiment_id) LEFT JOIN tops USING (experiment_id)
"""
