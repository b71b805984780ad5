"""DuckDB SQL for the raw-layer queries. Numbers are exact to 18 decimal places here."""

_NULL_VALUES = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)


def _build_parse_ctes(file: str) -> str:
    """Build the CTEs that parse a file type (matrix or sheet) into headers, columns, rows and cells."""
    return rf"""
{file}_text AS (
    SELECT run_id, line_no,
           regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{{FEFF}}', ''), line), '\r$',
               '') AS t
    FROM {file}_lines),
{file}_split AS MATERIALIZED (
    SELECT run_id, line_no, line_no = min(line_no) OVER (PARTITION BY run_id) AS is_header,
           [if(f LIKE '"%"', f[2:-2], f) FOR f IN string_split(t, chr(9))] AS fields
    FROM {file}_text WHERE t != ''),
{file}_header AS (
    SELECT run_id, fields AS titles, len(fields) AS width FROM {file}_split WHERE is_header),
{file}_column AS (
    SELECT run_id, generate_subscripts(titles, 1)::INT AS position, unnest(titles) AS title
    FROM {file}_header),
{file}_row AS (
    SELECT run_id, line_no, fields, width FROM {file}_split JOIN {file}_header USING (run_id)
    WHERE NOT is_header),
{file}_field AS (
    SELECT run_id, line_no, width, generate_subscripts(fields, 1)::INT AS position,
           unnest(fields) AS raw
    FROM {file}_row),
{file}_cell AS MATERIALIZED (
    SELECT run_id, line_no, position, title, raw, if(raw IN {_NULL_VALUES}, NULL, raw) AS text
    FROM (SELECT run_id, line_no FROM {file}_row) JOIN {file}_column USING (run_id)
    LEFT JOIN {file}_field USING (run_id, line_no, position))"""


def _strip_whitespace_sql(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"coalesce(regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g'), 'nan')"


_RAW_CTE = rf"""
WITH {_build_parse_ctes("matrix")}, {_build_parse_ctes("sheet")},
runs AS (SELECT run_id FROM matrix_lines UNION SELECT run_id FROM sheet_lines),
good_matrix AS (SELECT run_id FROM matrix_header WHERE titles[1:2] = ['EntrezGeneID', 'Length']),
lacking AS (
    SELECT run_id, coalesce(array_to_string(
        [c FOR c IN ['CellType', 'FileName', 'SampleName', 'Status']
         IF NOT coalesce(list_contains(titles, c), false)], ','), '') AS missing_columns
    FROM runs LEFT JOIN sheet_header USING (run_id)),
good_sheet AS (SELECT run_id FROM lacking WHERE missing_columns = ''),
library AS (
    SELECT run_id, position, title AS library_name,
           replace(split_part(title, '_', 1), '-', '.') AS sample_id
    FROM matrix_column WHERE position > 2),
spelled AS (
    SELECT *, if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(text),
               NULL) AS s
    FROM matrix_cell),
cell AS MATERIALIZED (
    SELECT *, if(abs(try_cast(s AS DECIMAL(38, 18))) < 9223372036854775808, s::DECIMAL(38, 18),
               NULL) AS n,
           if(n IS NULL, NULL, sign(s::DOUBLE)) AS sgn,
           coalesce(n = trunc(n) AND (n != 0 OR sgn = 0), false) AS whole,
           coalesce(sgn < 0 OR text = '-inf', false) AS negative
    FROM spelled),
record AS (
    SELECT run_id, line_no,
           first(text ORDER BY position) FILTER (title = 'FileName') AS file_name,
           first(text ORDER BY position) FILTER (title = 'SampleName') AS sample_name,
           first(text ORDER BY position) FILTER (title = 'CellType') AS cell_type,
           first(text ORDER BY position) FILTER (title = 'Status') AS status
    FROM sheet_cell GROUP BY ALL),
labelled AS (
    SELECT *, cell_type || '.' || status AS group_name FROM (
        SELECT run_id, line_no, file_name, {_strip_whitespace_sql("sample_name")} AS sample_id,
               lower({_strip_whitespace_sql("cell_type")}) AS cell_type, lower({_strip_whitespace_sql("status")}) AS status
        FROM record SEMI JOIN good_sheet USING (run_id))),
gene AS (
    SELECT run_id, line_no, trunc(max(n) FILTER (position = 1))::BIGINT AS gene_id,
           trunc(max(n) FILTER (position = 2))::BIGINT AS gene_length
    FROM cell SEMI JOIN good_matrix USING (run_id) GROUP BY ALL),
fact AS (
    SELECT run_id, line_no, position, gene_id, sample_id, library_name,
           trunc(n)::BIGINT AS expression_value
    FROM cell JOIN gene USING (run_id, line_no) JOIN library USING (run_id, position)),
ids AS (
    SELECT run_id, sample_id, count(a) AS library_columns, count(b) AS sheet_rows
    FROM (SELECT run_id, sample_id, 1 AS a, NULL AS b FROM library
          UNION ALL SELECT run_id, sample_id, NULL, 1 FROM labelled)
    GROUP BY ALL),
manifest AS (
    SELECT run_id, j IS NOT NULL AS readable, j->>'dataset' AS dataset,
           j->>'pipeline_version' AS pipeline_version,
           try_cast(j->>'retrieved_at' AS TIMESTAMPTZ) AS retrieved_at,
           j->>'$.sources.counts.url' AS counts_url,
           try_cast(j->>'$.sources.counts.output_bytes' AS BIGINT) AS counts_bytes,
           j->>'$.sources.counts.sha256' AS counts_sha256,
           j->>'$.sources.samples.url' AS samples_url,
           try_cast(j->>'$.sources.samples.bytes' AS BIGINT) AS samples_bytes,
           j->>'$.sources.samples.sha256' AS samples_sha256
    FROM (SELECT run_id, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS j
        FROM manifests))"""

_VALIDATED_CTE = f"""{_RAW_CTE},
fault(run_id, rule, position, title) AS (
    SELECT run_id, 0, NULL, NULL FROM matrix_row WHERE len(fields) > width
    UNION ALL SELECT run_id, 0, NULL, NULL FROM sheet_row WHERE len(fields) > width
    UNION ALL SELECT run_id, 1, NULL, NULL FROM runs ANTI JOIN good_matrix USING (run_id)
    UNION ALL SELECT run_id, 2, NULL, NULL FROM lacking, unnest(string_split(missing_columns, ','))
        WHERE missing_columns != ''
    UNION ALL SELECT run_id, 3, NULL, NULL FROM runs ANTI JOIN matrix_row USING (run_id)
    UNION ALL SELECT run_id, 4, NULL, NULL FROM runs ANTI JOIN sheet_row USING (run_id)
    UNION ALL SELECT run_id, 5, NULL, NULL FROM cell WHERE position = 1 AND n IS NULL
    UNION ALL SELECT run_id, 6, NULL, NULL FROM cell WHERE position = 1 AND n IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, n) > 1
    UNION ALL SELECT run_id, 7, NULL, NULL FROM cell WHERE position = 2 AND n IS NULL
    UNION ALL SELECT run_id, 8, NULL, NULL FROM cell WHERE position = 2 AND sgn <= 0
    UNION ALL SELECT run_id, 9, NULL, NULL FROM runs ANTI JOIN library USING (run_id)
    UNION ALL SELECT run_id, 10, NULL, NULL FROM library
        QUALIFY row_number() OVER (PARTITION BY run_id, sample_id) > 1
    UNION ALL SELECT run_id, 11, NULL, NULL FROM labelled
        QUALIFY row_number() OVER (PARTITION BY run_id, sample_id) > 1
    UNION ALL SELECT run_id, 12, NULL, NULL FROM ids WHERE 0 IN (library_columns, sheet_rows)
    UNION ALL SELECT run_id, 13, position, title FROM cell WHERE position > 2 AND text IS NULL
    UNION ALL SELECT run_id, 14, position, title FROM cell WHERE position > 2 AND negative
    UNION ALL SELECT run_id, 15, position, title FROM cell
        WHERE position > 2 AND text IS NOT NULL AND NOT whole
    UNION ALL SELECT run_id, 16, NULL, NULL
        FROM record, unnest([file_name, sample_name, cell_type, status]) AS u(v) WHERE v IS NULL),
first_fault AS (
    FROM fault QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY if(position IS NULL, rule, 13), position, rule) = 1),
valid AS (
    SELECT run_id, count(DISTINCT line_no) AS genes, count(DISTINCT position) AS samples,
           count(*) AS cells, count(DISTINCT gene_id) AS gene_ids,
           sum(expression_value)::BIGINT AS total
    FROM fact ANTI JOIN fault USING (run_id) GROUP BY ALL)"""

VALIDATE_DATASET = f"""{_VALIDATED_CTE}
SELECT run_id, if(rule IS NULL, 'PASS', 'FAIL') AS status, rule AS failed_rule,
       title AS failed_library,
       genes AS gene_count, samples AS sample_count, cells AS expression_value_count
FROM runs LEFT JOIN first_fault USING (run_id) LEFT JOIN valid USING (run_id)
"""

VALIDATION_RULE_RESULTS = f"""{_VALIDATED_CTE},
rules AS (
    SELECT run_id, unnest(range(17))::INT AS rule, unnest([
        'files_well_formed', 'matrix_leading_columns', 'sheet_required_columns', 'matrix_not_empty',
        'sheet_not_empty', 'raw_gene_id_present', 'raw_gene_id_unique', 'raw_length_present',
        'raw_length_positive', 'matrix_has_libraries', 'library_ids_unique', 'sample_names_unique',
        'sample_sets_match', 'counts_present', 'counts_non_negative', 'counts_integral',
        'metadata_null_fraction']) AS rule_name
    FROM runs),
judged AS (
    SELECT *, rule >= 5 AND rule NOT IN (11, 16) AND run_id NOT IN (FROM good_matrix)
              OR rule IN (11, 12, 16) AND run_id NOT IN (FROM good_sheet) AS skipped
    FROM rules)
SELECT run_id, rule, rule_name, if(skipped, NULL, count(fault.rule)) AS faults,
       CASE WHEN skipped THEN 'SKIPPED' WHEN faults = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM judged LEFT JOIN fault USING (run_id, rule)
GROUP BY run_id, rule, rule_name, skipped
"""

CURATE_DATASET = f"""{_VALIDATED_CTE}
SELECT run_id, sample_id, file_name, cell_type, status, group_name, library_name,
       sum(expression_value)::BIGINT AS total_count,
       genes AS gene_rows, samples AS sample_rows, cells AS expression_rows
FROM valid JOIN manifest USING (run_id) JOIN labelled USING (run_id)
JOIN fact USING (run_id, sample_id)
WHERE readable GROUP BY ALL
"""

RESUME_STOPPED_RUNS = f"""{_VALIDATED_CTE}
SELECT run_id, dataset, pipeline_version, counts_sha256, samples_sha256,
       genes AS gene_rows, samples AS sample_rows, cells AS fact_rows, total AS total_count
FROM valid JOIN manifest USING (run_id)
WHERE genes = gene_ids
    AND dataset || pipeline_version || counts_sha256 || samples_sha256 IS NOT NULL
"""

SCAN_COUNT_MATRIX = f"""{_RAW_CTE}
SELECT run_id, line_no, max(text) FILTER (position = 1) AS gene_text,
       max(text) FILTER (position = 2) AS length_text,
       coalesce(list(text ORDER BY position) FILTER (position > 2), []) AS counts, field_count
FROM matrix_cell JOIN (SELECT run_id, line_no, len(fields)::INT AS field_count FROM matrix_row)
    USING (run_id, line_no)
GROUP BY ALL
"""

SCAN_SAMPLE_SHEET = f"{_RAW_CTE} SELECT * FROM record"

SCAN_MANIFEST = f"{_RAW_CTE} SELECT * FROM manifest"

LIBRARY_SAMPLE_ID = f"""{_RAW_CTE}
SELECT *, count(*) OVER (PARTITION BY run_id, sample_id) > 1 AS collides FROM library
"""

GENE_DIMENSION = f"{_RAW_CTE} SELECT * FROM gene"

SAMPLE_DIMENSION = f"{_RAW_CTE} SELECT * FROM labelled"

EXPRESSION_TABLE = f"{_RAW_CTE} SELECT * FROM fact"

RAW_STRUCTURE_CHECKS = f"""{_RAW_CTE},
any_row AS (FROM matrix_row UNION ALL FROM sheet_row),
counted AS (
    SELECT run_id, run_id IN (FROM good_matrix) AS leading_columns_ok, missing_columns,
           (SELECT count(*) FROM library WHERE run_id = l.run_id) AS library_count,
           (SELECT count(*) FROM matrix_row WHERE run_id = l.run_id) AS matrix_rows,
           (SELECT count(*) FROM sheet_row WHERE run_id = l.run_id) AS sheet_rows,
           (SELECT count(*) FROM any_row WHERE run_id = l.run_id AND len(fields) < width)
               AS short_rows,
           (SELECT count(*) FROM any_row WHERE run_id = l.run_id AND len(fields) > width)
               AS long_rows
    FROM lacking l)
SELECT *, if(leading_columns_ok AND missing_columns = '' AND long_rows = 0
             AND library_count * matrix_rows * sheet_rows > 0, 'PASS', 'FAIL') AS status
FROM counted
"""

RAW_GENE_CHECKS = f"""{_RAW_CTE},
counted AS (
    SELECT run_id, count(*) FILTER (position = 1) AS records_checked,
           count(*) FILTER (position = 1 AND n IS NULL) AS raw_gene_id_present,
           count(n) FILTER (position = 1) - count(DISTINCT n) FILTER (position = 1)
               AS raw_gene_id_unique,
           count(*) FILTER (position = 2 AND n IS NULL) AS raw_length_present,
           count(*) FILTER (position = 2 AND sgn <= 0) AS raw_length_positive
    FROM good_matrix LEFT JOIN cell USING (run_id) GROUP BY ALL)
SELECT run_id, check_name, records_checked, records_failed,
       if(records_failed = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counted ON COLUMNS('^raw_') INTO NAME check_name VALUE records_failed)
"""

SAMPLE_SETS_MATCH = f"""{_RAW_CTE}
SELECT *, CASE WHEN sheet_rows = 0 THEN 'missing' WHEN library_columns = 0 THEN 'extra'
               ELSE 'repeated' END AS problem
FROM ids SEMI JOIN good_matrix USING (run_id) SEMI JOIN good_sheet USING (run_id)
WHERE (library_columns, sheet_rows) != (1, 1)
"""

LIBRARY_COUNT_CHECKS = f"""{_RAW_CTE}
SELECT run_id, position, library_name, count(line_no) AS records_checked,
       count(line_no) - count(text) AS missing_cells, count(*) FILTER (negative) AS negative_cells,
       count(text) FILTER (NOT whole) AS non_integer_cells,
       if(missing_cells + negative_cells + non_integer_cells = 0, 'PASS', 'FAIL') AS status
FROM library JOIN good_matrix USING (run_id) LEFT JOIN cell USING (run_id, position)
GROUP BY run_id, position, library_name
"""

METADATA_NULL_FRACTION = f"""{_RAW_CTE}
SELECT run_id, count(*) AS sheet_rows,
       4 * count(*) - count(file_name) - count(sample_name) - count(cell_type)
           - count(record.status) AS null_cells,
       null_cells / (4 * sheet_rows) AS null_fraction, if(null_cells = 0, 'PASS', 'FAIL') AS status
FROM record SEMI JOIN good_sheet USING (run_id) GROUP BY run_id
"""

QUARANTINE_BAD_CELLS = f"""{_RAW_CTE},
judged AS (
    SELECT run_id, line_no, position, title AS column_name, raw AS raw_value, CASE
        WHEN text IS NULL THEN 'missing'
        WHEN position > 2 AND negative THEN 'negative'
        WHEN n IS NULL THEN 'not_number'
        WHEN position = 1 AND line_no > min(line_no) OVER (PARTITION BY run_id, position, n)
            THEN 'repeated_id'
        WHEN position = 2 AND sgn <= 0 THEN 'not_positive'
        WHEN position > 2 AND NOT whole THEN 'fraction' END AS reason
    FROM cell
    UNION ALL SELECT run_id, line_no, position, NULL, raw, 'surplus' FROM matrix_field
    WHERE position > width)
SELECT * FROM judged SEMI JOIN good_matrix USING (run_id) WHERE reason IS NOT NULL
"""

RAW_INTEGRITY_AUDIT = f"""{_RAW_CTE},
listed AS (FROM (FROM runs UNION SELECT run_id FROM manifests) LEFT JOIN manifest USING (run_id)),
file(run_id, role, recorded_sha256, data) AS (
    SELECT run_id, 'counts', counts_sha256,
           coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '')
    FROM listed LEFT JOIN matrix_lines USING (run_id) GROUP BY ALL
    UNION ALL
    SELECT run_id, 'samples', samples_sha256,
           coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '')
    FROM listed LEFT JOIN sheet_lines USING (run_id) GROUP BY ALL)
SELECT run_id, role, strlen(data) AS observed_bytes, sha256(data) AS observed_sha256,
       recorded_sha256,
       CASE WHEN recorded_sha256 IS NULL THEN 'UNRECORDED'
            WHEN lower(recorded_sha256) = observed_sha256 THEN 'MATCH' ELSE 'CHANGED' END AS status
FROM file
"""
