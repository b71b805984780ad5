"""DuckDB SQL for the expression queries, written for readability and small inputs."""

_CELLS_CTE = """
cells AS MATERIALIZED (
    SELECT run_id, gene_id, sample_id, max(expression_value) AS v,
           (sum(v) OVER (PARTITION BY run_id, sample_id))::BIGINT AS total
    FROM fact_expression WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL
        AND expression_value >= 0
    GROUP BY run_id, gene_id, sample_id),
logged AS (SELECT *, log2(1 + 1e6 * v / total) AS x FROM cells WHERE total > 0),
run_samples AS (SELECT run_id, count(DISTINCT sample_id) AS n FROM logged GROUP BY ALL),
memberships AS (
    SELECT run_id, sample_id, min(group_name) AS group_name FROM dim_sample
    WHERE group_name IS NOT NULL GROUP BY ALL),
grouped AS (FROM logged JOIN memberships USING (run_id, sample_id))"""

DUPLICATE_LIBRARIES = f"""
WITH {_CELLS_CTE},
libraries AS (
    SELECT run_id, sample_id, list([gene_id, v] ORDER BY gene_id) AS content FROM logged
    GROUP BY ALL)
SELECT run_id, sample_id, first(run_id) OVER w AS first_run_id,
       first(sample_id) OVER w AS first_sample_id,
       count(*) OVER (PARTITION BY content) AS copies
FROM libraries WINDOW w AS (PARTITION BY content ORDER BY run_id, sample_id) QUALIFY copies > 1
"""

LIBRARY_QC_METRICS = f"""
WITH {_CELLS_CTE}
SELECT run_id, sample_id, count(*) AS genes, count(*) FILTER (v > 0) AS detected_genes,
       total AS library_size, median(v) AS median_count,
       list_sum(max(v, 10)) / nullif(total, 0) AS top10_share,
       total / nullif(median(total) OVER (PARTITION BY run_id), 0) AS relative_depth
FROM cells GROUP BY run_id, sample_id, total
"""

SAMPLE_LABEL_CHECK = f"""
WITH {_CELLS_CTE},
gaps AS (
    SELECT run_id, a.sample_id, b.group_name AS candidate, gene_id, any_value(a.x) - avg(b.x) AS gap
    FROM grouped a JOIN grouped b USING (run_id, gene_id) WHERE a.sample_id != b.sample_id
    GROUP BY ALL),
distances AS (SELECT run_id, sample_id, candidate, sqrt(avg(gap * gap)) AS d FROM gaps GROUP BY ALL)
SELECT run_id, sample_id, group_name, max(d) FILTER (candidate = group_name) AS own_distance,
       first(candidate ORDER BY round(d, 9), candidate) AS nearest_group,
       first(d ORDER BY round(d, 9), candidate) AS nearest_distance,
       own_distance IS NOT NULL AND nearest_group != group_name AS suspect
FROM (SELECT DISTINCT run_id, sample_id, group_name FROM grouped)
LEFT JOIN distances USING (run_id, sample_id)
GROUP BY run_id, sample_id, group_name
"""

SAMPLE_CORRELATION = f"""
WITH {_CELLS_CTE},
pairs AS (
    SELECT run_id, a.sample_id, b.sample_id AS other_sample_id, count(*) AS shared_genes,
           corr(a.x, b.x) AS correlation
    FROM logged a JOIN logged b USING (run_id, gene_id) WHERE a.sample_id != b.sample_id
    GROUP BY ALL HAVING count(*) >= 3 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT run_id, sample_id, (row_number() OVER (
           PARTITION BY run_id, sample_id
           ORDER BY round(correlation, 9) DESC, other_sample_id))::INT AS rank,
       other_sample_id, shared_genes, correlation
FROM pairs QUALIFY rank <= 3
"""

FLOWCELL_CONFOUNDING = f"""
WITH {_CELLS_CTE},
placed AS (
    SELECT run_id, pieces[2] AS flowcell, group_name
    FROM (SELECT run_id, sample_id, string_split(min(library_name), '_') AS pieces
          FROM fact_expression GROUP BY run_id, sample_id)
    JOIN memberships USING (run_id, sample_id) WHERE len(pieces) >= 5),
runs AS (
    SELECT run_id, count(*) AS samples, count(DISTINCT flowcell) AS flowcell_count,
           count(DISTINCT group_name) AS group_count
    FROM placed GROUP BY ALL)
SELECT run_id, samples, flowcell_count, group_count,
       sqrt(sum((coalesce(seen, 0) - f * g / samples) ** 2 / (f * g / samples))
            / nullif(samples * (least(flowcell_count, group_count) - 1), 0)) AS cramers_v
FROM runs
JOIN (SELECT run_id, flowcell, count(*) AS f FROM placed GROUP BY ALL) USING (run_id)
JOIN (SELECT run_id, group_name, count(*) AS g FROM placed GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT *, count(*) AS seen FROM placed GROUP BY ALL) USING (run_id, flowcell, group_name)
GROUP BY run_id, samples, flowcell_count, group_count
"""

TOP_EXPRESSED_GENES = f"""
WITH {_CELLS_CTE}
SELECT run_id, sample_id,
       (row_number() OVER (PARTITION BY run_id, sample_id ORDER BY v DESC, gene_id))::INT AS rank,
       gene_id, v AS expression_value, v / total AS share
FROM cells WHERE v > 0 QUALIFY rank <= 10
"""

NORMALIZE_EXPRESSION = f"""
WITH {_CELLS_CTE},
lengths AS (
    SELECT run_id, gene_id, max(gene_length) AS bases FROM dim_gene WHERE gene_length > 0
    GROUP BY ALL)
SELECT run_id, gene_id, sample_id, 1e6 * v / nullif(total, 0) AS cpm, log2(1 + cpm) AS log_cpm,
       1000 * cpm / bases AS rpkm,
       1e6 * rpkm / nullif(sum(rpkm) OVER (PARTITION BY run_id, sample_id), 0) AS tpm
FROM cells LEFT JOIN lengths USING (run_id, gene_id)
"""

MEDIAN_RATIO_SIZE_FACTORS = f"""
WITH {_CELLS_CTE},
usable AS (
    SELECT run_id, gene_id, geomean(v) AS typical FROM logged JOIN run_samples USING (run_id)
    WHERE v > 0 GROUP BY run_id, gene_id, n HAVING count(*) = n)
SELECT run_id, sample_id, count(typical) AS genes_used, exp(median(ln(v / typical))) AS size_factor
FROM logged LEFT JOIN usable USING (run_id, gene_id) GROUP BY ALL
"""

TRIMMED_MEAN_FACTORS = f"""
WITH {_CELLS_CTE},
deepest AS (
    SELECT run_id, gene_id, v AS r, total AS base FROM logged
    QUALIFY rank() OVER (PARTITION BY run_id ORDER BY total DESC, sample_id) = 1),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, sample_id) AS n,
           row_number() OVER (PARTITION BY run_id, sample_id ORDER BY v / r, gene_id) AS by_ratio,
           row_number() OVER (PARTITION BY run_id, sample_id
               ORDER BY v::HUGEINT * r, gene_id) AS by_level
    FROM logged JOIN deepest USING (run_id, gene_id) WHERE v > 0 AND r > 0),
factors AS (
    SELECT run_id, sample_id, 2 ** weighted_avg(
        log2((v / total) / (r / base)), 1 / (1 / v - 1 / total + 1 / r - 1 / base)) AS factor
    FROM ranked
    WHERE n >= 2 AND by_ratio BETWEEN 3 * n // 10 + 1 AND n - 3 * n // 10
        AND by_level BETWEEN n // 20 + 1 AND n - n // 20
    GROUP BY ALL)
SELECT run_id, sample_id, total AS library_size, coalesce(factor, 1) AS raw_factor,
       raw_factor / exp(avg(ln(raw_factor)) OVER (PARTITION BY run_id)) AS norm_factor
FROM (SELECT DISTINCT run_id, sample_id, total FROM logged)
LEFT JOIN factors USING (run_id, sample_id)
"""

QUANTILE_NORMALIZE = f"""
WITH {_CELLS_CTE},
used AS (
    FROM logged JOIN run_samples USING (run_id)
    QUALIFY count(*) OVER (PARTITION BY run_id, gene_id) = n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, sample_id ORDER BY v) AS k FROM used),
aimed AS (SELECT *, avg(v) OVER (PARTITION BY run_id, k) AS target FROM ranked)
SELECT run_id, gene_id, sample_id,
       avg(target) OVER (PARTITION BY run_id, sample_id, v) AS normalized_value
FROM aimed
"""

FILTER_EXPRESSED_GENES = f"""
WITH {_CELLS_CTE},
smallest AS (
    SELECT run_id, min(members) AS members FROM (
        SELECT run_id, group_name, count(DISTINCT sample_id) AS members FROM dim_sample
        WHERE sample_id IS NOT NULL AND group_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT run_id, gene_id, count(*) AS samples, sum(v)::BIGINT AS total_count,
       count(*) FILTER (v >= 10) AS expressed_samples, coalesce(members, 1) AS required_samples,
       expressed_samples >= required_samples AS keep
FROM cells LEFT JOIN smallest USING (run_id) GROUP BY run_id, gene_id, members
"""

GROUP_EXPRESSION_SUMMARY = f"""
WITH {_CELLS_CTE}
SELECT run_id, group_name, gene_id, count(*) AS samples,
       count(*) FILTER (v > 0) AS detected_samples,
       avg(v) AS mean_count, avg(x) AS mean_log_cpm, stddev_samp(x) AS sd_log_cpm
FROM grouped GROUP BY ALL
"""

MOST_VARIABLE_GENES = f"""
WITH {_CELLS_CTE}
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id
           ORDER BY round(var_samp(x), 9) DESC, gene_id))::INT AS rank,
       gene_id, count(*) AS samples, avg(x) AS mean_log_cpm, var_samp(x) AS variance
FROM logged GROUP BY run_id, gene_id HAVING round(var_samp(x), 9) > 0 QUALIFY rank <= 50
"""

CELL_TYPE_ATLAS = f"""
WITH {_CELLS_CTE},
latest AS (
    SELECT DISTINCT ON (dataset) run_id, dataset FROM dim_run ORDER BY loaded_at DESC, run_id),
typed AS (
    SELECT run_id, sample_id, min(cell_type) AS cell_type FROM dim_sample
    WHERE cell_type NOT IN ('', 'nan') GROUP BY ALL),
atlas AS (
    SELECT gene_id, cell_type, count(*) AS samples, count(DISTINCT dataset) AS datasets,
           count(*) FILTER (v > 0) / count(*) AS detection_rate, avg(x) AS mean_log_cpm
    FROM logged JOIN latest USING (run_id) JOIN typed USING (run_id, sample_id) GROUP BY ALL)
SELECT *, mean_log_cpm - (SELECT max(b.mean_log_cpm) FROM atlas b
                          WHERE b.gene_id = a.gene_id
                              AND b.cell_type != a.cell_type) AS marker_score
FROM atlas a
"""

DISPERSION_TREND = f"""
WITH {_CELLS_CTE},
depths AS (
    SELECT run_id, avg(total) AS depth FROM (SELECT DISTINCT run_id, sample_id, total FROM grouped)
    GROUP BY ALL),
moments AS (
    SELECT run_id, avg(v * depth / total) AS m, (var_samp(v * depth / total) - m) / (m * m) AS d
    FROM grouped JOIN depths USING (run_id)
    GROUP BY run_id, gene_id, group_name HAVING count(*) >= 2 AND sum(v) >= 10)
SELECT run_id, count(*) AS points,
       if(var_pop(1 / m) < 1e-18, NULL, regr_intercept(d, 1 / m)) AS intercept,
       if(var_pop(1 / m) < 1e-18, NULL, regr_slope(d, 1 / m)) AS slope
FROM moments GROUP BY run_id HAVING points >= 3
"""

REPLICATE_COUNTS = f"""
WITH {_CELLS_CTE},
depths AS (
    SELECT run_id, sum(v) AS run_reads, count(DISTINCT sample_id) AS run_samples
    FROM grouped GROUP BY ALL)
SELECT run_id, run_reads, run_samples, list(v ORDER BY sample_id), list(total ORDER BY sample_id)
FROM grouped JOIN depths USING (run_id)
GROUP BY run_id, run_reads, run_samples, gene_id, group_name HAVING count(*) >= 2 AND sum(v) >= 10
"""

_GENE_PAIRS_CTE = """
centred AS (
    SELECT run_id, sample_id, gene_id, x - avg(x) OVER (PARTITION BY run_id, gene_id) AS z
    FROM logged
    QUALIFY 10 * count(*) OVER (PARTITION BY gene_id) >= (SELECT sum(n) FROM run_samples)),
pairs AS MATERIALIZED (
    SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS shared_samples,
           sum(a.z * b.z) / sqrt(sum(a.z * a.z) * sum(b.z * b.z)) AS correlation
    FROM centred a JOIN centred b USING (run_id, sample_id) WHERE a.gene_id < b.gene_id GROUP BY ALL
    HAVING count(*) >= 20 AND least(sum(a.z * a.z), sum(b.z * b.z)) > 1e-9
        AND abs(correlation) >= 0.7)"""

GENE_COEXPRESSION = f"WITH {_CELLS_CTE}, {_GENE_PAIRS_CTE} SELECT * FROM pairs"

COEXPRESSION_MODULES = f"""
WITH RECURSIVE {_CELLS_CTE}, {_GENE_PAIRS_CTE},
links AS (
    SELECT unnest([gene_a, gene_b]) AS a, unnest([gene_b, gene_a]) AS b FROM pairs
    WHERE abs(correlation) >= 0.8),
reached(gene_id, member) AS (
    SELECT a, a FROM links UNION SELECT gene_id, b FROM reached JOIN links ON a = member),
genes AS (
    SELECT gene_id, min(member) AS module_id, count(*) AS module_size,
           (SELECT count(*) FROM links WHERE a = gene_id) AS degree
    FROM reached GROUP BY gene_id)
SELECT *, row_number() OVER (PARTITION BY module_id ORDER BY degree DESC, gene_id) = 1 AS is_hub
FROM genes
"""

_MEDIAN_POLISH_CTE = ", ".join(f"""
by_gene{n} AS (
    SELECT * REPLACE (r - median(r) OVER (PARTITION BY run_id, gene_id) AS r) FROM swept{n}),
swept{n + 1} AS (
    SELECT * REPLACE (r - median(r) OVER (PARTITION BY run_id, sample_id) AS r,
                      effect + median(r) OVER (PARTITION BY run_id, sample_id) AS effect)
    FROM by_gene{n})""" for n in range(5))

MEDIAN_POLISH = f"""
WITH {_CELLS_CTE}, swept0 AS (SELECT *, log2(1 + v) AS r, 0::DOUBLE AS effect FROM cells), {_MEDIAN_POLISH_CTE}
SELECT run_id, sample_id, max(effect) AS sample_effect, median(abs(r)) AS residual_spread
FROM swept5 GROUP BY ALL
"""
