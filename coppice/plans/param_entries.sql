-- The entries of every distinct parameter text. Covers decimal numbers and the string escapes of JSON.
WITH grammar AS (
    SELECT params,
        '(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")' AS string,
        '(' || string || ')\s*:\s*(' || string
            || '|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|None|True|False|null|true|false)' AS entry
    FROM (SELECT params FROM trials UNION SELECT params FROM grid_results)
), tokens AS (
    SELECT params, unnest(keys) AS key, unnest(items) AS item, generate_subscripts(keys, 1) AS position
    FROM (
        SELECT params, regexp_extract_all(params, entry, 1) AS keys, regexp_extract_all(params, entry, 2) AS items
        FROM grammar
        WHERE regexp_full_match(params, '\s*\{\s*(?:' || entry || '\s*,\s*)*(?:' || entry || '\s*)?\}\s*')
    )
), decoded AS (
    SELECT params, position, item, list_transform([key, item], lambda token: CASE token[1]
        WHEN '"' THEN json_extract_string(token, '$')
        WHEN '''' THEN json_extract_string('"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"', '$')
    END) AS texts
    FROM tokens
)
SELECT params, texts[1] AS param, regexp_replace(texts[1], '^model__', '') AS name,
    CASE WHEN texts[2] IS NOT NULL THEN 'string' WHEN lower(item) IN ('true', 'false') THEN 'boolean'
         WHEN item IN ('None', 'null') THEN 'none' ELSE 'number' END AS kind,
    TRY_CAST(item AS DOUBLE) AS number_value,
    CASE kind WHEN 'boolean' THEN lower(item) ELSE texts[2] END AS text_value
FROM decoded
QUALIFY position = max(position) OVER (PARTITION BY params, texts[1])
