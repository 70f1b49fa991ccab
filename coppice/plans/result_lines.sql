-- Every non-empty line below a header, with its fields by column name.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n|\r$') AS parts FROM result_files)
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM lines
), named AS (
    SELECT body.file_id, body.line_no, body.line, len(body.fields) = len(header.fields) AS is_complete,
        map(header.fields, list_resize(body.fields, len(header.fields))) AS field
    FROM split AS body JOIN split AS header ON header.file_id = body.file_id AND header.line_no = 1
    WHERE body.line_no > 1 AND body.line <> ''
)
SELECT file_id, line_no, field,
    is_complete
    AND len(string_split(line, '"')) % 2 = 1
    AND coalesce(field['overfit_flg'] IN ('True', 'False'), true)
    AND len(list_filter(
        ['mean_test_accuracy', 'mean_test_precision', 'mean_test_recall', 'mean_test_f1', 'mean_train_accuracy',
         'mean_train_precision', 'mean_train_recall', 'mean_train_f1', 'overfit'],
        lambda name: NOT regexp_full_match(field[name], 'nan|[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
    )) = 0 AS valid
FROM named
