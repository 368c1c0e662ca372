"""Input table schemas, declared explicitly so that jobs skip schema inference from file footers."""

DAY_FEATURES = tuple(f"x{number}" for number in range(1, 11))
STORE_FEATURES = tuple(f"store_x{number}" for number in range(1, 11))
DAY_SCHEMA = ", ".join(
    [
        "store_id bigint",
        "day_index int",
        *(f"{name} int" for name in DAY_FEATURES),
        "sales double",
    ]
)
STORE_SCHEMA = ", ".join(
    ["store_id bigint", *(f"{name} int" for name in STORE_FEATURES)]
)

TABLE_SCHEMAS = {
    # One row per file in an object store; keys are unique.
    "bucket_objects": "object_key string, content binary, modified_at timestamp",
    # A detector's raw output for one image: flattened boxes, labels and scores.
    "detections": "image_key string, model string, prediction array<array<float>>",
    "documents": "doc_id bigint, text string",
    # A sentiment model's output for one validation example.
    "eval_logits": """
        experiment_id bigint, epoch int, example_no bigint, logits array<float>, label int, agree_level int""",
    # One row per training run; config, hparams and validation are JSON.
    "experiments": """
        experiment_id bigint, forked_from bigint, model_name string, repo string, commit_id string, state string,
        started_at timestamp, ended_at timestamp, config string,
        checkpoints array<struct<
            uuid: string, trial_id: bigint, batches: int, reported_at: timestamp, hparams: string, validation: string
        >>""",
    # One row per scraped sample, before relabelling; a null or NaN value marks the end of its series.
    "metric_samples": """
        instance string, job string, metric string, labels map<string, string>, ts timestamp, value double,
        received_at timestamp""",
    # One row per feature of a linear model, with a weight per class; feature -1 is the bias.
    "model_weights": "feature string, model string, feature_no bigint, weights array<double>",
    "phrase_lines": "path string, line_no bigint, line string",
    # A question-answering model's output for one window.
    "qa_logits": "question_id string, window_no int, start_logits array<float>, end_logits array<float>",
    # One row per entry in a commit's full file listing.
    "repo_files": """
        repo string, commit_no int, commit_id string, committed_at timestamp, path string, file_type string,
        content binary""",
    # One row per logged request; rows with the same ID are duplicates, and the body is JSON.
    "serving_requests": """
        request_id bigint, task string, model_name string, version_name string, received_at timestamp, body string""",
    "store_days": f"{DAY_SCHEMA}, file_name string",
    "stores": STORE_SCHEMA,
    # One row per file in an object store containing logged image tables and their data files; keys are unique.
    "table_objects": "object_key string, content binary, modified_at timestamp",
}
