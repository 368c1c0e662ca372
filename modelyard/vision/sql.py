"""Reference DuckDB queries for photo tables, labels and unpacked boxes, used by the tests to verify job output."""

_PHOTOS_CTE = r"""
WITH listed AS (
    SELECT DISTINCT split_part(object_key, '/', 2) AS set_name, split_part(object_key, '/', 3) AS release,
           unnest(string_split(try(decode(content)), chr(10))) AS image_id
    FROM bucket_objects WHERE regexp_full_match(object_key, 'photos/[^/]+/v[12]/ImageSets/Main/train\.txt')
),
photos AS (
    SELECT release, picture.object_key AS key, picture.content AS image, try(decode(xml.content)) AS annotations
    FROM bucket_objects picture
    JOIN listed ON set_name = split_part(picture.object_key, '/', 2)
      AND release = split_part(picture.object_key, '/', 3)
               AND image_id = split_part(split_part(picture.object_key, '/', -1), '.', 1) AND image_id <> ''
    JOIN bucket_objects xml
      ON xml.object_key = replace(replace(picture.object_key, 'JPEGImages', 'Annotations'), '.jpg', '.xml')
    WHERE regexp_full_match(picture.object_key, 'photos/[^/]+/[^/]+/JPEGImages/.*\.jpg')
      AND octet_length(picture.content) > 0 AND annotations IS NOT NULL
)
"""

TRAINING_PHOTOS = f"""{_PHOTOS_CTE}
SELECT key, octet_length(image) AS image_bytes, md5(image) AS image_md5, annotations FROM photos WHERE release = 'v1'
"""

PHOTO_VERSIONS = f"""{_PHOTOS_CTE}
SELECT unnest(if(release = 'v1', [0, 1], [1])) AS version, key, md5(image) AS image_md5,
       md5(annotations) AS annotations_md5
FROM photos
"""

PHOTO_ORDINALS = f"""{_PHOTOS_CTE}
SELECT key, octet_length(image) AS image_bytes, row_number() OVER (ORDER BY key) - 1 AS position FROM photos
"""

PET_LABELS = r"""
SELECT repo, path, split_part(path, '/', 3) AS subset, if(starts_with(split_part(path, '/', 4), 'dog'), 0, 1) AS label,
       ['dog', 'cat'][label + 1] AS class_name, if(contains(path, 'dog'), 0, 1) AS path_label
FROM (FROM repo_files QUALIFY commit_no = max(commit_no) OVER (PARTITION BY repo))
WHERE file_type = 'FILE' AND regexp_full_match(path, '/images/(train|eval)/[^/]*\.jpg')
"""

_PREDICTIONS_CTE = """
WITH predictions AS (
    SELECT DISTINCT model, image_key, prediction[1] AS corners, prediction[2] AS classes, prediction[3] AS scores,
           len(scores)::INT AS n
    FROM detections
    WHERE len(prediction) = 3 AND len(corners) = 4 * n AND len(classes) = n
      AND len(list_filter(corners || scores, lambda x: isfinite(x))) = 5 * n
      AND len(list_filter(classes, lambda x: x BETWEEN 0 AND 19 AND x = floor(x))) = n
)
"""

DETECTION_BOXES = f"""{_PREDICTIONS_CTE}
SELECT model, image_key, i::INT AS box_no, corners[4 * i + 1] AS x1, corners[4 * i + 2] AS y1, corners[4 * i + 3] AS x2,
       corners[4 * i + 4] AS y2, classes[i + 1]::INT AS label, scores[i + 1] AS score
FROM (SELECT *, unnest(range(n)) AS i FROM predictions)
"""

SERVED_BOXES = f"""{_PREDICTIONS_CTE},
cuts AS (
    SELECT *, coalesce(list_position(list_transform(scores, lambda s: s::DOUBLE < 0.9), true) - 1, n) AS sure,
           coalesce(list_position(list_transform(scores, lambda s: s::DOUBLE < 0.7), true) - 1, n) AS likely,
           least(greatest(sure, 1), n)::INT AS served
    FROM predictions
)
SELECT model, image_key, n AS detected, served,
       list_transform(range(served), lambda i: corners[4 * i + 1 : 4 * i + 4]) AS boxes,
       greatest(likely - 1, 0)::INT AS preview
FROM cuts
"""
