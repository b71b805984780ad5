"""Generate small, low-cardinality synthetic runs so that ties, nulls and duplicates are common."""

import json
import random
from itertools import starmap

from tests.builders import at, make_manifest

_FIELDS = (
    *(
        "",
        "NA",
        "0",
        "-0",
        "1",
        "1.0",
        "1e0",
        "1.5",
        "1.50",
        ".5",
        "-2",
        "-2.5",
        " 3 ",
        '"4"',
    ),
    *('"', '""', "x", "inf", "-inf", "9007199254740993", "9223372036854775808"),
)
_NAMES = ("a", "A", "a.b", "é", "\U0001f9ec", "\uff21", "", " a", "nan", "001")
_COUNTS = (0, 0, 1, 2, 2, 10, 40, 3_000_000_000)


def _random_raw_files(rng: random.Random) -> tuple[list[str], list[str]]:
    error_rate = rng.choice([0, 0, 0.03, 0.3])

    def make_line(fields: list, edge_cases: tuple) -> str:
        fields = [
            rng.choice(edge_cases) if rng.random() < error_rate else str(field)
            for field in fields
        ]
        if rng.random() < error_rate:
            fields = rng.choice([[], fields[:-1], [*fields, ""]])
        return "\t".join(fields) + rng.choice(["", "\r"])

    names = rng.sample(_NAMES[: 10 if error_rate else 6], rng.randint(0, 3))
    libraries = [f"{name.replace('.', '-')}_fc" for name in names]
    matrix = [make_line(["EntrezGeneID", "Length", *libraries], _NAMES)]
    for gene in range(rng.randint(0, 4)):
        counts = [rng.randrange(9) for _ in names]
        matrix.append(make_line([gene, 100, *counts], _FIELDS))
    sheet = [
        make_line(["Status", "SampleName", "FileName", "CellType"], ("Status", "note"))
    ]
    sheet += [make_line([" Fed\u00a0", name, "f", "É"], _NAMES) for name in names]
    leading_lines = rng.choice([[], [], ["\ufeff"], ["", "\r"]])
    return leading_lines + matrix, ["\ufeff" + sheet[0], *sheet[1:]]


def _random_star_rows(rng: random.Random, run_id: str) -> dict[str, list]:
    error_rate = rng.choice([0, 0, 0.02, 0.2])

    def corrupt_rows(rows: list[tuple], edge_cases: dict[int, tuple]) -> list[tuple]:
        """Randomly drop or duplicate rows and inject ``edge_cases``, keyed by column index."""

        def corrupt_value(column: int, original):
            return (
                rng.choice(edge_cases[column])
                if column in edge_cases and rng.random() < error_rate
                else original
            )

        resampled = (
            row
            for row in rows
            for _ in range(rng.choices([0, 1, 2], [error_rate, 1, error_rate])[0])
        )
        return [tuple(starmap(corrupt_value, enumerate(row))) for row in resampled]

    genes = rng.sample(range(-2, 9), rng.randint(0, 8))
    samples, facts = [], []
    for name in rng.sample(_NAMES, rng.randint(0, 7)):
        labels = rng.choice(["t", "t", "β"]), rng.choice(["control", "fed"])
        samples.append((run_id, name, "f", *labels, ".".join(labels)))
        library = f"{name}_{rng.randrange(2)}_b_l_r"
        for gene in genes:
            facts.append(
                (
                    run_id,
                    gene,
                    name,
                    library,
                    rng.choice(_COUNTS),
                    at(rng.randrange(4) / 2),
                )
            )

    digests = [str(rng.randrange(150)) for _ in range(2)]
    run_row = (run_id, f"d{rng.randrange(25)}", "1", *digests, at(rng.randrange(3)))
    gene_rows = [(run_id, gene, rng.choice([999, 1000])) for gene in genes]
    text_edge_cases = (None, "", "nan", "a")
    fact_edge_cases = {
        1: (None, 99),
        2: text_edge_cases,
        3: text_edge_cases,
        4: (None, -1, 7),
        5: (at(9),),
    }
    return {
        "dim_run": corrupt_rows([run_row], {3: text_edge_cases})[:1],
        "dim_gene": corrupt_rows(gene_rows, {1: (None, 1), 2: (None, 0)}),
        "dim_sample": corrupt_rows(
            samples, dict.fromkeys(range(1, 6), text_edge_cases)
        ),
        "fact_expression": corrupt_rows(facts, fact_edge_cases),
    }


def _random_summaries(rng: random.Random, run_id: str) -> list[tuple]:
    def random_count() -> int | None:
        return rng.choices([4, 5, None], [30, 1, 1])[0]

    def random_status() -> str | None:
        return rng.choice(["PASS", "PASS", "FAIL", "pass", None])

    count_fields = "gene_count sample_count expression_value_count gene_rows sample_rows expression_rows"
    stages = ("validate", "transform", "load", "quality", "other")
    rows = {}
    for stage in rng.choices(stages, k=rng.randint(0, 9)):
        check = {
            "check_name": rng.choice(["a", None]),
            "status": random_status(),
            "records_failed": random_count(),
        }
        body = {name: random_count() for name in count_fields.split()} | {
            "tables": {
                name: random_count()
                for name in ("dim_gene", "dim_sample", "fact_expression")
            },
            "checks": rng.choice([None, [], [check, check], [check, {}, None, 5]]),
            "status": random_status(),
            "checked_at": "2025-02-28T23:30:00.000001-05:00",
        }
        text = json.dumps(body)
        key = (run_id, stage, at(rng.choice([-1, 0, 0.5, 47.9, 48])))
        rows[key] = rng.choices([text, text[:-1], f"[{text}]"], [12, 1, 1])[0]
    return [
        (*key, text) for key, text in rows.items() for _ in range(rng.randint(1, 2))
    ]


def random_tables(seed: int, num_runs: int = 120) -> dict[str, list[tuple]]:
    """Return random rows for the raw layer, star schema and stage results, keyed by table name."""
    rng, tables = random.Random(seed), {}
    for run_id in map("run{}".format, range(num_runs)):
        files = zip(("matrix_lines", "sheet_lines"), _random_raw_files(rng))
        rows = {
            name: [(run_id, *line) for line in enumerate(lines, start=1)]
            for name, lines in files
        }
        rows["manifests"] = [
            (
                run_id,
                rng.choices([make_manifest(), make_manifest(None), "{"], [8, 1, 1])[0],
            )
        ]
        rows["stage_results"] = _random_summaries(rng, run_id)
        for name, new_rows in (rows | _random_star_rows(rng, run_id)).items():
            tables.setdefault(name, []).extend(new_rows if rng.random() < 0.97 else [])
    return tables
