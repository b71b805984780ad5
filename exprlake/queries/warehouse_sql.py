"""DuckDB SQL equivalents of the star-schema queries."""

_RUNS = """
runs AS (
    SELECT run_id FROM dim_run UNION SELECT run_id FROM dim_gene
    UNION SELECT run_id FROM dim_sample UNION SELECT run_id FROM fact_expression),
sizes AS (
    SELECT run_id, (SELECT count(*) FROM dim_gene WHERE run_id = r.run_id) AS genes,
           (SELECT count(*) FROM dim_sample WHERE run_id = r.run_id) AS samples,
           (SELECT count(*) FROM fact_expression WHERE run_id = r.run_id) AS expression_rows
    FROM runs r)"""

_QUALITY_CHECKS = """
tested(run_id, check_name, failed) AS (
    SELECT run_id, 'gene_id_not_null', gene_id IS NULL FROM dim_gene
    UNION ALL SELECT run_id, 'gene_length_positive', gene_length <= 0 FROM dim_gene
    UNION ALL SELECT run_id, 'sample_metadata_complete',
        sample_id || file_name || cell_type || status || group_name IS NULL FROM dim_sample
    UNION ALL SELECT run_id, 'expression_non_negative', expression_value < 0 FROM fact_expression
    UNION ALL SELECT run_id, 'expression_key_unique', gene_id IS NULL OR sample_id IS NULL
        OR row_number() OVER (PARTITION BY run_id, gene_id, sample_id) > 1 FROM fact_expression
    UNION ALL SELECT run_id, 'gene_relationship_valid', d.run_id IS NULL
        FROM fact_expression LEFT JOIN dim_gene d USING (run_id, gene_id)
    UNION ALL SELECT run_id, 'sample_relationship_valid', d.run_id IS NULL
        FROM fact_expression LEFT JOIN dim_sample d USING (run_id, sample_id)
    UNION ALL SELECT run_id, 'expression_matrix_complete', expression_rows != genes * samples
    FROM sizes),
planned AS (
    SELECT run_id, unnest([
        'gene_id_not_null', 'gene_length_positive', 'sample_metadata_complete',
        'expression_non_negative', 'expression_key_unique', 'gene_relationship_valid',
        'sample_relationship_valid', 'expression_matrix_complete']) AS check_name
    FROM runs),
results AS (
    SELECT run_id, check_name, count(tested.run_id) AS records_checked,
           count(*) FILTER (failed) AS records_failed,
           if(records_failed = 0, 'PASS', 'FAIL') AS status
    FROM planned LEFT JOIN tested USING (run_id, check_name) GROUP BY run_id, check_name),
gated AS (SELECT run_id FROM results GROUP BY run_id HAVING sum(records_failed) = 0)"""


def _null_columns_sql(*columns: str) -> str:
    name_exprs = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return f"concat_ws(',', {name_exprs})"


_NULL_ROWS = f"""
SELECT 'dim_run', run_id, NULL, NULL,
    {_null_columns_sql("counts_sha256", "pipeline_version", "samples_sha256")} FROM dim_run
UNION ALL SELECT 'dim_gene', run_id, gene_id, NULL,
    {_null_columns_sql("gene_id", "gene_length")} FROM dim_gene
UNION ALL SELECT 'dim_sample', run_id, NULL, sample_id,
    {_null_columns_sql("cell_type", "file_name", "group_name", "sample_id", "status")} FROM dim_sample
UNION ALL SELECT 'fact_expression', run_id, gene_id, sample_id,
    {_null_columns_sql("expression_value", "gene_id", "library_name", "sample_id")} FROM fact_expression"""

_CONSTRAINTS = f"""
with_nulls AS (
    FROM ({_NULL_ROWS}) AS t(table_name, run_id, gene_id, sample_id, null_columns)
    WHERE null_columns != ''),
repeated AS (
    FROM (
        SELECT 'dim_gene', run_id, gene_id, NULL, count(*), count(DISTINCT [gene_length]) > 1
        FROM dim_gene WHERE gene_id IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'dim_sample', run_id, NULL, sample_id, count(*),
            count(DISTINCT [file_name, cell_type, status, group_name]) > 1
        FROM dim_sample WHERE sample_id IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'fact_expression', run_id, gene_id, sample_id, count(*),
            count(DISTINCT (library_name, expression_value)) > 1
        FROM fact_expression WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL GROUP BY ALL
    ) AS t(table_name, run_id, gene_id, sample_id, row_count, conflicting)
    WHERE row_count > 1),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_no FROM fact_expression),
orphans AS (
    SELECT 'dim_run' AS parent_table, * FROM numbered ANTI JOIN dim_run USING (run_id)
    UNION ALL SELECT 'dim_gene', * FROM numbered ANTI JOIN dim_gene USING (run_id, gene_id)
    UNION ALL SELECT 'dim_sample', * FROM numbered ANTI JOIN dim_sample USING (run_id, sample_id)),
loadable AS (
    FROM dim_run ANTI JOIN with_nulls USING (run_id) ANTI JOIN repeated USING (run_id)
    ANTI JOIN orphans USING (run_id))"""

QUALITY_SUITE = f"WITH {_RUNS}, {_QUALITY_CHECKS} SELECT * FROM results"

QUALITY_GATE = f"""
WITH {_RUNS}, {_QUALITY_CHECKS}
SELECT run_id, count(*) AS check_count, count(*) FILTER (records_failed > 0) AS failed_count,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (records_failed > 0), '')
           AS failed_checks,
       if(failed_count = 0, 'PASS', 'FAIL') AS status
FROM results GROUP BY run_id
"""

RUN_REPORT = rf"""
WITH {_RUNS}, {_QUALITY_CHECKS},
group_lines AS (
    SELECT run_id, list(format('| {{}} | {{}} |', group_name, n) ORDER BY group_name) AS body
    FROM (SELECT run_id, group_name, count(*) AS n FROM dim_sample GROUP BY ALL) GROUP BY run_id),
reports AS (
    SELECT run_id, [
        '# Pipeline run report', '## Run', '- Run ID: `' || run_id || '`',
        '- Dataset: `' || dataset || '`',
        '- Pipeline version: `' || coalesce(pipeline_version, 'None') || '`',
        '- Loaded at: `' || regexp_replace(
            strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', '') || '`',
        '- Count matrix SHA-256: `' || coalesce(counts_sha256, 'None') || '`',
        '- Metadata SHA-256: `' || coalesce(samples_sha256, 'None') || '`',
        '## Warehouse', format('- Genes: **{{:,}}**', genes),
        format('- Samples: **{{:,}}**', samples),
        format('- Expression rows: **{{:,}}**', expression_rows),
        '## Sample groups', '| Group | Samples |', '| --- | ---: |'
    ] || coalesce(body, []) || [
        '## Data quality', '- Checks run: **8**', '- Failed checks: **0**', '- Status: **PASS**'
    ] AS lines
    FROM dim_run JOIN gated USING (run_id) JOIN sizes USING (run_id)
    LEFT JOIN group_lines USING (run_id))
SELECT run_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM reports
"""

NOT_NULL_VIOLATIONS = f"WITH {_CONSTRAINTS} SELECT * FROM with_nulls"

PRIMARY_KEY_VIOLATIONS = f"WITH {_CONSTRAINTS} SELECT * FROM repeated"

FOREIGN_KEY_VIOLATIONS = (
    f"WITH {_CONSTRAINTS} SELECT * EXCLUDE (written_at, fact_no) FROM orphans"
)

LOAD_WAREHOUSE = f"""
WITH {_RUNS}, {_CONSTRAINTS}
SELECT run_id, if(run_id IN (SELECT run_id FROM loadable), 'PASS', 'FAIL') AS status,
       (SELECT count(*) FROM with_nulls WHERE run_id = s.run_id) AS null_rows,
       (SELECT coalesce(sum(row_count - 1), 0)::BIGINT FROM repeated WHERE run_id = s.run_id)
           AS duplicate_rows,
       (SELECT count(DISTINCT fact_no) FROM orphans WHERE run_id = s.run_id) AS orphan_rows,
       if(dataset IS NULL, 0, genes) AS genes_loaded,
       if(dataset IS NULL, 0, samples) AS samples_loaded,
       if(dataset IS NULL, 0, expression_rows) AS facts_loaded
FROM sizes s LEFT JOIN loadable USING (run_id)
"""

REFRESH_CURRENT_WAREHOUSE = f"""
WITH {_RUNS}, {_CONSTRAINTS}
SELECT dataset, run_id, loaded_at, genes AS gene_rows, samples AS sample_rows,
       expression_rows AS fact_rows,
       (SELECT coalesce(sum(expression_value), 0)::BIGINT FROM fact_expression
           WHERE run_id = s.run_id)
           AS total_count
FROM sizes s JOIN loadable USING (run_id)
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY loaded_at DESC, run_id) = 1
"""

WAREHOUSE_COUNTS = f"""
WITH {_RUNS}
SELECT * FROM sizes
UNION ALL SELECT NULL, coalesce(sum(COLUMNS(* EXCLUDE run_id)), 0)::BIGINT FROM sizes
"""

SAMPLE_GROUP_COUNTS = """
SELECT run_id, group_name, count(*) AS sample_count FROM dim_sample GROUP BY ALL
"""

RUN_PROVENANCE = """
SELECT DISTINCT ON (dataset) dataset, * EXCLUDE (dataset) FROM dim_run
ORDER BY loaded_at DESC, run_id
"""

LONG_GENE_EXPRESSION = """
SELECT dataset, group_name, count(*) AS fact_rows, count(DISTINCT gene_id) AS genes,
       sum(expression_value)::BIGINT AS total_count, avg(expression_value) AS mean_count
FROM fact_expression JOIN dim_run USING (run_id) JOIN dim_gene USING (run_id, gene_id)
JOIN dim_sample USING (run_id, sample_id)
WHERE gene_length >= 1000 GROUP BY ALL
"""

MISSING_EXPRESSION_CELLS = """
SELECT run_id, gene_id, sample_id FROM dim_gene JOIN dim_sample USING (run_id)
WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL
EXCEPT SELECT run_id, gene_id, sample_id FROM fact_expression
"""

EXPORT_COUNT_MATRIX = f"""
WITH {_RUNS}, {_QUALITY_CHECKS}, {_CONSTRAINTS},
clean AS (FROM fact_expression SEMI JOIN gated USING (run_id) SEMI JOIN loadable USING (run_id))
SELECT run_id, 1::BIGINT AS line_no,
       concat_ws(chr(9), 'EntrezGeneID', 'Length',
           string_agg(title, chr(9) ORDER BY sample_id)) AS line
FROM (SELECT run_id, sample_id, min(library_name) AS title FROM clean GROUP BY ALL) GROUP BY run_id
UNION ALL
SELECT run_id, 1 + row_number() OVER (PARTITION BY run_id ORDER BY gene_id),
       concat_ws(chr(9), gene_id, gene_length,
           string_agg(expression_value, chr(9) ORDER BY sample_id))
FROM clean JOIN dim_gene USING (run_id, gene_id) GROUP BY run_id, gene_id, gene_length
"""

RUN_EXPRESSION_DIFF = """
WITH cells AS (
    SELECT run_id AS source, gene_id, sample_id, max(expression_value) AS v FROM fact_expression
    WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND expression_value >= 0 GROUP BY ALL),
steps AS (
    SELECT dataset, run_id,
           lag(run_id) OVER (PARTITION BY dataset
               ORDER BY loaded_at, run_id DESC) AS previous_run_id
    FROM dim_run QUALIFY previous_run_id IS NOT NULL)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
               ELSE 'changed' END AS change
FROM (SELECT steps.*, gene_id, sample_id, v AS old_value FROM steps
    JOIN cells ON source = previous_run_id)
FULL JOIN (SELECT steps.*, gene_id, sample_id, v AS new_value FROM steps
    JOIN cells ON source = run_id)
    USING (dataset, run_id, previous_run_id, gene_id, sample_id)
WHERE old_value IS DISTINCT FROM new_value
"""

SAMPLE_LABEL_HISTORY = """
WITH listed AS (
    SELECT DISTINCT ON (run_id, sample_id) * FROM dim_sample JOIN dim_run USING (run_id)
    WHERE sample_id IS NOT NULL ORDER BY cell_type NULLS LAST, status NULLS LAST),
starts AS (
    FROM listed QUALIFY [cell_type, status] IS DISTINCT FROM lag([cell_type, status]) OVER (
        PARTITION BY dataset, sample_id ORDER BY loaded_at, run_id DESC))
SELECT dataset, sample_id, (row_number() OVER w)::INT AS version, cell_type, status, run_id,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY dataset, sample_id ORDER BY loaded_at, run_id DESC)
"""

MERGE_GENE_CATALOG = """
SELECT DISTINCT ON (gene_id) gene_id, gene_length, run_id AS source_run_id,
       min(loaded_at) OVER w AS first_seen, min(gene_length) OVER w AS min_length,
       max(gene_length) OVER w AS max_length
FROM dim_gene JOIN dim_run USING (run_id) WHERE gene_id IS NOT NULL AND gene_length > 0
WINDOW w AS (PARTITION BY gene_id) ORDER BY loaded_at DESC, run_id, gene_length DESC
"""

RUN_LINEAGE_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT a.run_id AS a, b.run_id AS b FROM dim_run a JOIN dim_run b USING (counts_sha256)
    UNION SELECT a.run_id, b.run_id FROM dim_run a JOIN dim_run b USING (samples_sha256)),
reached(origin, member) AS (
    SELECT run_id, run_id FROM dim_run UNION SELECT origin, b FROM reached JOIN links ON a = member)
SELECT origin AS run_id, first(member ORDER BY loaded_at, member) AS root_run_id,
       count(*) AS family_runs, count(DISTINCT dataset) AS family_datasets
FROM reached JOIN dim_run ON dim_run.run_id = member GROUP BY origin
"""
