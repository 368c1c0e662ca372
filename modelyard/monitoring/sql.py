"""Reference DuckDB SQL for the monitoring results, using one row per sample. Tests compare job output against it."""

_ON_TIME_SOURCE = "(SELECT * FROM metric_samples WHERE epoch_us(received_at) - epoch_us(ts) <= 120000000)"

_SAMPLES_CTE_TEMPLATE = """
cleaned AS (
    SELECT job, instance, metric, epoch_us(ts) AS t, CASE WHEN NOT isnan(value) THEN value END AS value,
           map_from_entries(list_filter(map_entries(labels), lambda e: e.value <> '')) AS labels
    FROM {source}
),
relabelled AS (
    SELECT * REPLACE (map_concat(
        labels,
        CASE WHEN job = 'master' AND regexp_full_match(labels['task_actor'], '/experiments/(.+)/.*/.*', 's')
             THEN MAP(['experiment_id'], [regexp_extract(labels['task_actor'], '/experiments/(.+)/.*/.*', 1, 's')]) END,
        CASE WHEN job = 'nodes' AND labels['id'] LIKE '/docker/_%'
             THEN MAP(['container_runtime_id'], [labels['id'][9:]]) END,
        CASE WHEN job = 'nodes' AND metric LIKE 'DCGM%' AND labels['UUID'] IS NOT NULL
             THEN MAP(['gpu_uuid'], [labels['UUID']]) END
    ) AS labels)
    FROM cleaned
),
samples AS (
    SELECT job, instance, metric, t, max(value) AS value, any_value(labels) AS labels,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ','), '')
                   AS label_text
    FROM relabelled GROUP BY ALL
),
seen AS (
    SELECT *, ((t + 59999999) // 60000000 + later) * 60000000 AS step_us FROM samples, range(5) AS ahead(later)
),
instants AS (
    SELECT *, make_timestamp(step_us) AS step
    FROM (FROM seen QUALIFY t = max(t) OVER (PARTITION BY job, instance, metric, label_text, step_us))
    WHERE value IS NOT NULL
),
in_range AS (
    SELECT *, lag(value) OVER (PARTITION BY job, instance, metric, label_text, range_seconds, step_us ORDER BY t)
           AS prior
    FROM seen, (VALUES (60), (300)) AS ranges(range_seconds)
    WHERE value IS NOT NULL AND t > step_us - range_seconds * 1000000
      AND regexp_matches(metric, '_(total|sum|count|bucket)$')
),
observed AS (
    SELECT job, instance, metric, label_text, range_seconds, step_us, any_value(labels) AS labels,
           count(*) - 1 AS gaps, max(t) - min(t) AS span, arg_min(value, t) AS first_value,
           min(t) - step_us + range_seconds * 1000000 AS head, step_us - max(t) AS tail,
           sum(CASE WHEN value < prior THEN value ELSE value - prior END) AS increase
    FROM in_range GROUP BY job, instance, metric, label_text, range_seconds, step_us HAVING count(*) >= 2
),
rates AS (
    SELECT *, make_timestamp(step_us) AS step,
           increase * (
               span
               + least(if(10 * head * gaps >= 11 * span, span / gaps / 2, head),
                       if(increase > 0 AND first_value >= 0, span * first_value / increase, NULL))
               + if(10 * tail * gaps >= 11 * span, span / gaps / 2, tail)
           ) / span / range_seconds AS rate
    FROM observed
),
api AS (
    SELECT replace(metric, 'grpc_server_', '') AS counter, range_seconds, step, rate, labels['le'] AS le,
           labels['grpc_type'] IS NOT DISTINCT FROM 'unary' AS unary,
           coalesce(labels['grpc_method'], '') AS grpc_method,
           coalesce(labels['grpc_code'], '') AS code, code NOT IN ('OK', 'NotFound', 'InvalidArgument') AS failed
    FROM rates WHERE job = 'api-server' AND metric LIKE 'grpc_server_%'
),
readings AS (
    SELECT job, instance, metric, label_text, labels, step, value FROM instants
    UNION ALL
    SELECT job, instance, 'busy_cores', label_text, labels, step, rate
    FROM rates WHERE metric = 'container_cpu_usage_seconds_total' AND range_seconds = 60
),
pooled AS (SELECT *, unnest(list_distinct([coalesce(labels['resource_pool'], ''), '*'])) AS pool FROM readings)
"""
_ALL_SAMPLES_CTE = "WITH " + _SAMPLES_CTE_TEMPLATE.format(source="metric_samples")
_ON_TIME_SAMPLES_CTE = "WITH " + _SAMPLES_CTE_TEMPLATE.format(source=_ON_TIME_SOURCE)

_SELECT_SAMPLES = "SELECT job, instance, metric, label_text, make_timestamp(t) AS ts, value FROM samples"
MERGED_SAMPLES = _ALL_SAMPLES_CTE + _SELECT_SAMPLES
ON_TIME_SAMPLES = _ON_TIME_SAMPLES_CTE + _SELECT_SAMPLES

INSTANT_VALUES = f"""{_ALL_SAMPLES_CTE}
SELECT job, instance, metric, label_text, step, make_timestamp(t) AS sample_ts, value FROM instants
"""
COUNTER_RATES = (
    _ALL_SAMPLES_CTE
    + "SELECT job, instance, metric, label_text, range_seconds, step, rate FROM rates"
)

ON_TIME_ENDPOINT_RATES = f"""{_ON_TIME_SAMPLES_CTE}
SELECT range_seconds, step, grpc_method, sum(rate) AS requests_per_second, sum(if(failed, rate, 0)) AS errors_per_second
FROM api WHERE counter = 'handled_total' GROUP BY ALL
"""

_REQUEST_RATES = """
SELECT panel, name, step, sum(rate) AS value
FROM (
    SELECT if(failed, 'failure', 'success') AS panel, '' AS name, * FROM api WHERE counter = 'handled_total'
    UNION ALL SELECT 'duration', '', * FROM api WHERE counter = 'handling_seconds_sum' AND unary
    UNION ALL SELECT 'by_status', code, * FROM api WHERE counter = 'handled_total' AND unary
    UNION ALL SELECT 'by_endpoint', grpc_method, * FROM api WHERE counter = 'started_total'
)
WHERE range_seconds = 60 GROUP BY ALL
"""
REQUEST_RATES = _ALL_SAMPLES_CTE + _REQUEST_RATES

_P95_LATENCY = """
SELECT step, grpc_method,
       CASE WHEN NOT isinf(bounds[-1]) OR len(bounds) < 3 OR sums[-1] = 0 THEN 'NaN'::DOUBLE
            WHEN i = len(bounds) THEN bounds[-2]
            ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (0.95 * sums[-1] - sums[i - 1]) / (sums[i] - sums[i - 1])
       END AS p95_seconds
FROM (
    SELECT *, list_position(list_transform(sums, lambda s: s >= 0.95 * sums[-1] * (1 - 1e-9)), true) AS i
    FROM (
        SELECT step, grpc_method, [0] || list(bound ORDER BY bound) AS bounds,
               [0] || list(raised ORDER BY bound) AS sums
        FROM (
            SELECT step, grpc_method, bound,
                   max(sum(rate)) OVER (PARTITION BY step, grpc_method ORDER BY bound) AS raised
            FROM (SELECT *, try_cast(le AS DOUBLE) AS bound FROM api)
            WHERE counter = 'handling_seconds_bucket' AND unary AND range_seconds = 300
              AND (le = '+Inf' OR isfinite(bound))
            GROUP BY step, grpc_method, bound
        )
        GROUP BY ALL
    )
)
"""
P95_LATENCY = _ALL_SAMPLES_CTE + _P95_LATENCY

_SLOW_REQUEST_SHARE = """
SELECT step, grpc_method, if(abs(slow) < 1e-9, 0, slow) AS slow_percent
FROM (
    SELECT step, grpc_method, 100 - sum(rate) FILTER (le = '5') / sum(rate) FILTER (le = '+Inf') * 100 AS slow
    FROM api
    WHERE counter = 'handling_seconds_bucket' AND unary AND range_seconds = 300
      AND grpc_method NOT IN ('AllocationPreemptionSignal', 'AllGather')
    GROUP BY ALL
)
WHERE slow IS NOT NULL
"""
SLOW_REQUEST_SHARE = _ALL_SAMPLES_CTE + _SLOW_REQUEST_SHARE

_MEAN_DURATION = """
SELECT step, grpc_method,
       sum(rate) FILTER (counter = 'handling_seconds_sum') / sum(rate) FILTER (counter = 'handling_seconds_count')
           AS mean_seconds
FROM api WHERE unary AND range_seconds = 300 AND grpc_method NOT IN ('AllocationPreemptionSignal', 'Login', 'AllGather')
GROUP BY ALL HAVING mean_seconds IS NOT NULL
"""
MEAN_DURATION = _ALL_SAMPLES_CTE + _MEAN_DURATION

_ENDPOINT_ERRORS = """
SELECT step, grpc_method, sum(rate) FILTER (failed) AS errors_per_second,
       100 * sum(rate) FILTER (failed) / sum(rate) AS error_percent
FROM api WHERE counter = 'handled_total' AND unary AND range_seconds = 60 GROUP BY ALL HAVING bool_or(failed)
"""
ENDPOINT_ERRORS = _ALL_SAMPLES_CTE + _ENDPOINT_ERRORS

API_DASHBOARD = f"""{_ALL_SAMPLES_CTE}
({_REQUEST_RATES})
UNION ALL SELECT 'p95', grpc_method, step, p95_seconds FROM ({_P95_LATENCY})
UNION ALL SELECT 'slow_percent', grpc_method, step, slow_percent FROM ({_SLOW_REQUEST_SHARE})
UNION ALL SELECT 'mean_duration', grpc_method, step, mean_seconds FROM ({_MEAN_DURATION})
UNION ALL SELECT 'error_percent', grpc_method, step, error_percent FROM ({_ENDPOINT_ERRORS})
UNION ALL SELECT 'errors_per_second', grpc_method, step, errors_per_second FROM ({_ENDPOINT_ERRORS})
"""

_GPU_USAGE = """
SELECT step, pool, 100 * sum(busy) / nullif(sum(gpus), 0) AS allocation_percent,
       avg(used) AS gpu_percent, avg(memory) AS memory_percent
FROM (
    SELECT step, pool, labels['gpu'],
           count(*) FILTER (metric = 'DCGM_FI_DEV_GPU_UTIL' AND value > 0) AS busy,
           count(*) FILTER (metric = 'DCGM_FI_DEV_GPU_UTIL') AS gpus,
           avg(value) FILTER (metric = 'DCGM_FI_DEV_GPU_UTIL') AS used,
           avg(value) FILTER (metric = 'DCGM_FI_DEV_MEM_COPY_UTIL') AS memory
    FROM pooled WHERE metric IN ('DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_MEM_COPY_UTIL') GROUP BY ALL
)
GROUP BY ALL
"""
GPU_USAGE = _ALL_SAMPLES_CTE + _GPU_USAGE

_CPU_MEMORY_USAGE = """
SELECT step, pool, 100 * sum(value) FILTER (metric = 'busy_cores') / any_value(cores) AS cpu_percent,
       100 * sum(value) FILTER (metric = 'container_memory_usage_bytes')
           / sum(value) FILTER (metric = 'machine_memory_bytes') AS memory_percent
FROM pooled
LEFT JOIN (SELECT step, sum(value) AS cores FROM instants WHERE metric = 'machine_cpu_cores' GROUP BY step) USING (step)
GROUP BY step, pool HAVING cpu_percent IS NOT NULL OR memory_percent IS NOT NULL
"""
CPU_MEMORY_USAGE = _ALL_SAMPLES_CTE + _CPU_MEMORY_USAGE

_FREE_DISK = """
SELECT step, pool, 100 * sum(limits.value - used.value) / sum(limits.value) AS free_percent
FROM (FROM pooled WHERE metric = 'container_fs_limit_bytes') AS limits
LEFT JOIN (FROM pooled WHERE metric = 'container_fs_usage_bytes') AS used USING (job, instance, label_text, step, pool)
GROUP BY step, pool HAVING count(used.value) > 0
"""
FREE_DISK = _ALL_SAMPLES_CTE + _FREE_DISK

HARDWARE_GAUGES = f"""{_ALL_SAMPLES_CTE},
points AS (
    SELECT pool, unnest(['allocation', 'gpu', 'gpu_memory']) AS gauge,
           unnest([allocation_percent, gpu_percent, memory_percent]) AS point FROM ({_GPU_USAGE})
    UNION ALL SELECT pool, 'cpu', cpu_percent FROM ({_CPU_MEMORY_USAGE})
    UNION ALL SELECT pool, 'free_disk', free_percent FROM ({_FREE_DISK})
)
SELECT pool, gauge, if(gauge IN ('cpu', 'free_disk'), avg(point), max(point)) AS value, count(*) AS points,
       count(*) FILTER (round(point, 6) >= 80) AS points_high,
       round(value, 6) >= if(gauge = 'allocation', 88.2, 90) AS alert
FROM points WHERE isfinite(point) GROUP BY pool, gauge
"""

_OWNER_USAGE_TEMPLATE = """,
sources AS (
    SELECT metric, labels['{id}'] AS id, step, sum(value) AS value
    FROM readings WHERE metric IN ({metrics}) GROUP BY ALL
),
containers AS (
    SELECT v.metric, l.labels['container_id'] AS id, v.step, {combine}(v.value) AS value
    FROM sources v JOIN instants l ON l.metric = '{link}' AND l.step = v.step AND l.labels['{id}'] = v.id GROUP BY ALL
),
allocations AS (
    SELECT v.metric, l.labels['allocation_id'] AS id, v.step, {combine}(v.value) AS value
    FROM containers v
    JOIN instants l ON l.metric = 'container_id_allocation_id' AND l.step = v.step AND l.labels['container_id'] = v.id
    GROUP BY ALL
),
jobs AS (
    SELECT v.metric, level, l.labels[level || '_id'] AS owner, v.step, {combine}(v.value) AS value
    FROM (VALUES ('task'), ('experiment')) AS levels(level), allocations v
    JOIN instants l ON l.metric = 'allocation_id_task_id_task_actor' AND l.step = v.step
      AND l.labels['allocation_id'] = v.id
    GROUP BY ALL
),
owners AS (
    FROM jobs
    UNION ALL
    SELECT v.metric, 'label', l.labels['label'], v.step, {combine}(v.value)
    FROM jobs v JOIN instants l ON l.metric = 'experiment_id_label' AND l.step = v.step
      AND l.labels['experiment_id'] = v.owner
    WHERE level = 'experiment' GROUP BY ALL
)
SELECT {columns} FROM owners WHERE owner IS NOT NULL
"""
GPU_USAGE_BY_OWNER = _ALL_SAMPLES_CTE + _OWNER_USAGE_TEMPLATE.format(
    id="gpu_uuid",
    metrics="'DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_MEM_COPY_UTIL'",
    link="gpu_uuid_container_id",
    combine="avg",
    columns="metric, level, owner, step, value AS percent",
)
CPU_USAGE_BY_OWNER = _ALL_SAMPLES_CTE + _OWNER_USAGE_TEMPLATE.format(
    id="container_runtime_id",
    metrics="'busy_cores'",
    link="container_id_runtime_container_id",
    combine="sum",
    columns="level, owner, step, value AS cores",
)

HARDWARE_DASHBOARD = f"""{_ALL_SAMPLES_CTE}
FROM (
    SELECT unnest(['allocation', 'gpu', 'gpu_memory']) AS panel, 'pool' AS level, pool AS name, step,
           unnest([allocation_percent, gpu_percent, memory_percent]) AS value FROM ({_GPU_USAGE})
    UNION ALL SELECT unnest(['cpu', 'memory']), 'pool', pool, step, unnest([cpu_percent, memory_percent])
    FROM ({_CPU_MEMORY_USAGE})
    UNION ALL SELECT 'free_disk', 'pool', pool, step, free_percent FROM ({_FREE_DISK})
    UNION ALL SELECT if(metric = 'DCGM_FI_DEV_GPU_UTIL', 'gpu', 'gpu_memory'), level, owner, step, percent
    FROM ({GPU_USAGE_BY_OWNER})
    UNION ALL SELECT 'cpu_cores', level, owner, step, cores FROM ({CPU_USAGE_BY_OWNER})
)
WHERE value IS NOT NULL
"""

MATCH_CONFLICTS = f"""{_ALL_SAMPLES_CTE}
SELECT metric, labels[if(metric LIKE 'DCGM%', 'gpu_uuid', 'experiment_id')] AS match_value, step, count(*) AS series
FROM instants
WHERE metric IN ('DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_MEM_COPY_UTIL', 'allocation_id_task_id_task_actor')
  AND match_value IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

SELECTOR_VALUES = f"""{_ALL_SAMPLES_CTE}
SELECT *, row_number() OVER (PARTITION BY variable ORDER BY value) - 1 AS position
FROM (
    SELECT variable, labels[variable] AS value, count(DISTINCT (job, instance, metric, label_text)) AS series
    FROM samples, (VALUES ('label'), ('resource_pool'), ('experiment_id'), ('task_id')) AS variables(variable)
    WHERE labels[variable] IS NOT NULL GROUP BY 1, 2
)
"""

UTILISATION_PERCENTILES = f"""{_ALL_SAMPLES_CTE}
SELECT metric, pool, if(instance IS NULL, 'full_cluster', 'single_node_average') AS scope, sum(n)::BIGINT AS samples,
       avg(mean) AS mean, avg(q[1]) AS median, avg(q[2]) AS p75, avg(q[3]) AS p90
FROM (
    SELECT metric, coalesce(labels['resource_pool'], '') AS pool, instance,
           count(*) AS n, avg(value) AS mean, quantile_cont(value, [0.5, 0.75, 0.9]) AS q
    FROM samples
    WHERE isfinite(value) AND metric IN ('DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_MEM_COPY_UTIL',
    'container_memory_usage_bytes')
    GROUP BY GROUPING SETS ((metric, pool, instance), (metric, pool))
)
GROUP BY 1, 2, 3
"""
