"""DuckDB SQL reference implementations of the search term queries."""

from venuedex.plans.common_sql import is_json_object, trim

_TEXT_PATH = "'$.candidates[0].content.parts[0].text'"

_CLASSIFIED_REPLIES = rf"""
WITH replies AS (
    SELECT *, CASE WHEN {is_json_object('reply')} THEN reply END AS envelope FROM term_requests
), texts AS (
    SELECT *, CASE WHEN json_type(envelope, {_TEXT_PATH}) = 'VARCHAR' THEN envelope ->> {_TEXT_PATH} END AS text
    FROM replies
), unfenced AS (
    SELECT *, regexp_replace(regexp_replace({trim('text')}, '^```[a-z]*\n?', ''), '[` \n]+$', '') AS body FROM texts
), answers AS (
    SELECT *, CASE WHEN {is_json_object('body')} THEN body END AS answer, lower({trim('raw_term')}) AS typed FROM unfenced
), judged AS (
    SELECT *, CASE
        WHEN coalesce(typed, '') = '' THEN 'blank'
        WHEN json_type(answer, '$.label') = 'VARCHAR' AND json_type(answer, '$.slug') = 'VARCHAR' THEN 'model'
        ELSE 'local' END AS method
    FROM answers
)
SELECT * FROM judged"""

TERM_NORMALIZE = f"""
SELECT run_id, method,
    CASE method WHEN 'model' THEN answer ->> '$.label' WHEN 'local' THEN typed END AS label,
    CASE method
        WHEN 'model' THEN answer ->> '$.slug'
        WHEN 'local' THEN trim(regexp_replace(typed, '[^a-z0-9]+', '_', 'g'), '_') END AS slug,
    CASE method WHEN 'model' THEN answer ->> '$.corrected' WHEN 'local' THEN raw_term END AS corrected,
    CASE method
        WHEN 'model' THEN json_extract(answer, '$.is_valid')::VARCHAR IS DISTINCT FROM 'false'
        ELSE method = 'local' END AS is_valid
FROM ({_CLASSIFIED_REPLIES})"""

SLUG_COLLISIONS = f"""
SELECT slug, label, count(*) OVER (PARTITION BY slug) AS labels, count(*) AS requests, min(asked_at) AS first_asked_at
FROM ({TERM_NORMALIZE}) JOIN term_requests USING (run_id)
WHERE is_valid
GROUP BY slug, label
QUALIFY labels >= 2"""

TERM_REFUSAL_REPORT = f"""
WITH terms AS (SELECT * FROM ({_CLASSIFIED_REPLIES}) JOIN ({TERM_NORMALIZE}) USING (run_id, method))
SELECT r.run_id, r.raw_term, r.asked_at, IF(r.method = 'blank', 'no_term', 'invalid_term') AS reason,
    IF(r.method = 'blank', NULL, coalesce(r.answer ->> '$.message', '')) AS message,
    count(a.run_id) AS times_accepted, last(a.label ORDER BY a.asked_at, a.run_id) AS accepted_label
FROM terms r LEFT JOIN terms a ON a.typed = r.typed AND a.method = 'model' AND a.is_valid
WHERE NOT r.is_valid
GROUP BY ALL"""
