"""Reference DuckDB SQL queries for the evaluation results. The tests compare job output against these."""

_EXAMPLES_CTE = """
WITH usable AS (
    SELECT DISTINCT experiment_id, epoch, example_no, label, agree_level, logits::DOUBLE[] AS z
    FROM eval_logits
    WHERE label IN (0, 1, 2) AND len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
),
examples AS (
    SELECT *, list_max(z) AS peak, list_position(z, peak) - 1 AS guess,
           peak - z[label + 1] + ln(exp(z[1] - peak) + exp(z[2] - peak) + exp(z[3] - peak)) AS loss,
           count(*) OVER (PARTITION BY experiment_id, epoch)
               / count(*) OVER (PARTITION BY experiment_id, epoch, label) AS weight,
           (row_number() OVER (PARTITION BY experiment_id, epoch ORDER BY example_no) - 1) // 64 AS batch_no
    FROM usable
),
batches AS (
    SELECT experiment_id, epoch, count(*) AS size, count(*) FILTER (guess = label) AS hits,
           sum(loss) AS loss_sum, sum(weight * loss) AS weighted_sum, sum(weight) AS weight_sum
    FROM examples GROUP BY experiment_id, epoch, batch_no
)
"""

CLASSIFICATION_REPORT = f"""{_EXAMPLES_CTE}
SELECT experiment_id, epoch, class_name, count(*) FILTER (label = class) AS support,
       count(*) FILTER (guess = class) AS guessed, count(*) FILTER (guess = class AND label = class) AS correct,
       correct / guessed AS "precision", correct / support AS recall,
       2 * "precision" * recall / ("precision" + recall) AS f1, avg((guess = label)::INT) AS accuracy
FROM examples, (VALUES (0, 'positive'), (1, 'negative'), (2, 'neutral')) AS classes(class, class_name)
GROUP BY experiment_id, epoch, class_name
"""

VALIDATION_ACCURACY = f"""{_EXAMPLES_CTE}
SELECT experiment_id, epoch, sum(size)::BIGINT AS examples, sum(hits)::BIGINT AS correct, count(*) AS batches,
       sum(hits) / sum(size) AS accuracy, avg(hits / size) AS batch_accuracy
FROM batches GROUP BY ALL
"""

VALIDATION_BY_AGREEMENT = f"""{_EXAMPLES_CTE}
SELECT experiment_id, epoch, agree_level, count(*) AS examples, avg((guess = label)::INT) AS accuracy, avg(loss) AS loss
FROM examples GROUP BY ALL
"""

VALIDATION_LOSS = f"""{_EXAMPLES_CTE}
SELECT experiment_id, epoch, sum(size)::BIGINT AS examples, sum(loss_sum) / sum(size) AS loss,
       sum(weighted_sum) / sum(weight_sum) AS weighted_loss, avg(weighted_sum / weight_sum) AS batch_loss
FROM batches GROUP BY ALL
"""

BEST_EPOCHS = f"""
SELECT *, epoch = max(epoch) FILTER (is_best) OVER (PARTITION BY experiment_id) AS kept
FROM (
    SELECT experiment_id, epoch, batch_loss,
           min(batch_loss) OVER (PARTITION BY experiment_id ORDER BY epoch) AS best_so_far,
           batch_loss <= best_so_far * (1 + 1e-9) AS is_best
    FROM ({VALIDATION_LOSS})
)
"""
