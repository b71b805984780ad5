"""DuckDB reference SQL for the stage summary queries."""

ACCEPTED_SUMMARIES_CTE = """
stages(stage, step) AS (VALUES ('validate', 1), ('transform', 2), ('load', 3), ('quality', 4)),
accepted AS MATERIALIZED (
    SELECT DISTINCT run_id, stage, step, saved_at, body AS j FROM stage_results
    JOIN stages USING (stage)
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT')"""

_DOCUMENTS_CTE = f"""{ACCEPTED_SUMMARIES_CTE},
documents AS (
    SELECT run_id, stage, saved_at, j IS NOT NULL AS accepted, j->>'status' AS status,
           (j->>(['checked_at', 'transformed_at', 'loaded_at', 'checked_at'][step]))::TIMESTAMPTZ
               AS reported_at,
           (j->>(['gene_count', 'gene_rows', '$.tables.dim_gene'][step]))::BIGINT AS genes,
           (j->>(['sample_count', 'sample_rows', '$.tables.dim_sample'][step]))::BIGINT AS samples,
           (j->>(['expression_value_count', 'expression_rows',
               '$.tables.fact_expression'][step]))::BIGINT
               AS expression_rows,
           if(step = 4, j->>'check_count', NULL)::BIGINT AS check_count,
           if(step = 4, j->>'failed_count', NULL)::BIGINT AS failed_count
    FROM (SELECT DISTINCT run_id, stage, saved_at FROM stage_results)
    LEFT JOIN accepted USING (run_id, stage, saved_at))"""

LOAD_AUDIT_DOCUMENTS = f"WITH {_DOCUMENTS_CTE} SELECT * FROM documents"

QUALITY_FAILURE_TREND = f"""
WITH {ACCEPTED_SUMMARIES_CTE},
executed AS (
    SELECT run_id, saved_at, unnest(json_extract(j, '$.checks[*]')) AS c FROM accepted
    WHERE step = 4)
SELECT date_trunc('week', saved_at AT TIME ZONE 'UTC')::DATE AS week_start,
       c->>'check_name' AS check_name,
       count(*) AS executions, count(*) FILTER ((c->>'status') IS DISTINCT FROM 'PASS') AS failures,
       count(DISTINCT run_id) FILTER ((c->>'status') IS DISTINCT FROM 'PASS') AS failing_runs,
       coalesce(sum((c->>'records_checked')::BIGINT), 0)::BIGINT AS records_checked,
       coalesce(sum((c->>'records_failed')::BIGINT), 0)::BIGINT AS records_failed
FROM executed GROUP BY ALL
"""

STAGE_FUNNEL = f"""
WITH {ACCEPTED_SUMMARIES_CTE},
finished AS (SELECT run_id, step, min(saved_at) AS moment FROM accepted GROUP BY ALL),
runs AS (
    SELECT run_id, date_trunc('month', min(moment) AT TIME ZONE 'UTC')::DATE AS month_start,
           max(step) AS last_step
    FROM finished GROUP BY run_id),
timed AS (
    SELECT month_start, stage, s.step = last_step AS ended, f.moment,
           if(f.moment >= p.moment, (epoch_us(f.moment) - epoch_us(p.moment)) / 1e6, NULL) AS took
    FROM runs r CROSS JOIN stages s
    LEFT JOIN finished f ON f.run_id = r.run_id AND f.step = s.step
    LEFT JOIN finished p ON p.run_id = r.run_id AND p.step = s.step - 1)
SELECT month_start, stage, count(moment) AS runs_finished, count(*) FILTER (ended) AS runs_ended,
       median(took) AS median_seconds, max(took) AS max_seconds
FROM timed GROUP BY ALL
"""

STAGE_COUNT_RECONCILIATION = f"""
WITH {_DOCUMENTS_CTE},
latest AS (
    SELECT DISTINCT ON (run_id, stage) * FROM documents
    WHERE accepted AND stage != 'quality' ORDER BY saved_at DESC)
SELECT run_id, max(expression_rows) FILTER (stage = 'validate') AS validated_cells,
       max(expression_rows) FILTER (stage = 'transform') AS curated_rows,
       max(expression_rows) FILTER (stage = 'load') AS loaded_rows,
       CASE WHEN greatest(count(DISTINCT genes), count(DISTINCT samples),
                          count(DISTINCT expression_rows)) > 1 THEN 'MISMATCH'
            WHEN count(genes) + count(samples) + count(expression_rows) < 9 THEN 'INCOMPLETE'
            ELSE 'MATCH' END AS status
FROM (SELECT DISTINCT run_id FROM stage_results) LEFT JOIN latest USING (run_id) GROUP BY run_id
"""
