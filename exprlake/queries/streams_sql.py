"""DuckDB SQL for the expected output of the streaming queries once all input is processed."""

from exprlake.queries.audit_sql import ACCEPTED_SUMMARIES_CTE

STREAM_FACT_UPSERT = """
SELECT DISTINCT ON (run_id, gene_id, sample_id) * FROM fact_expression
WHERE COLUMNS(*) IS NOT NULL AND expression_value >= 0
ORDER BY written_at DESC, expression_value DESC, library_name
"""

STREAM_QUALITY_MONITOR = """
SELECT run_id, date_trunc('hour', written_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS facts,
       count(*) FILTER (gene_id || sample_id || library_name || expression_value IS NULL)
           AS null_rows,
       count(*) FILTER (expression_value < 0) AS negative_rows,
       count(*) - count(g.run_id) AS unknown_genes, count(*) - count(s.run_id) AS unknown_samples,
       if(null_rows + negative_rows + unknown_genes + unknown_samples = 0, 'PASS', 'FAIL') AS status
FROM fact_expression
LEFT JOIN (SELECT DISTINCT run_id, gene_id FROM dim_gene) g USING (run_id, gene_id)
LEFT JOIN (SELECT DISTINCT run_id, sample_id FROM dim_sample) s USING (run_id, sample_id)
GROUP BY run_id, window_start
"""

STREAM_RUN_COMPLETION = """
WITH pairs AS (
    SELECT run_id, gene_id, sample_id, min(written_at) AS arrived
    FROM dim_gene JOIN dim_sample USING (run_id)
    LEFT JOIN fact_expression USING (run_id, gene_id, sample_id)
    WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL GROUP BY ALL)
SELECT run_id, count(*) AS expected_cells, count(arrived) AS received_cells,
       if(count(*) = count(arrived), 'COMPLETE', 'OPEN') AS status,
       if(count(*) = count(arrived), max(arrived), NULL) AS completed_at
FROM pairs GROUP BY run_id
"""

STREAM_RUN_STATUS = f"""
WITH {ACCEPTED_SUMMARIES_CTE}
SELECT DISTINCT ON (run_id) run_id, stage AS last_stage, saved_at, j->>'status' AS status,
       if(status = 'PASS', ['transform', 'load', 'quality', 'report'][step], stage) AS next_stage
FROM accepted ORDER BY step DESC, saved_at DESC
"""
