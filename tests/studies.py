"""Small study datasets for tests. All patients, values and corrupted lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime import create_small_df
from cohortlab.sources.lines import LINES_SCHEMA
from cohortlab.sources.study import SCHEMAS

# A study small enough to verify by hand: a* are cases, n* are controls and x* are neither.
MATRIX = """\
PATIENT_ID,DIAGNOSIS,101,102,103,104,105,106
a1,4,4,2,1,7,2,9
a2,5,6,4,3,7,4,9
a3,4,8,,,7,,9
n1,1,1,1,6,7,,9
n2,1,3,1,8,7,,9
n3,1,0,3,13,7,,9
x1,2,50,50,50,7,50,9
x2,,60,60,60,7,60,9
x3,4.0,70,70,70,7,70,9"""
CATALOGUE = """\
2,x,Human,x,101;102
9,x,Human,x,103
10,x,Human,x,101;999
11,x,Human,x,101;101
12,x,Human,x,104
13,x,Human,x,105
14,x,Human,x,
15,x,Mouse,x,101;103
16,x,Human,x,999"""
SELECTION = "12.5\n10,ignored\n2\n9\n9\n777"

NUMBER_FORMATS = {
    "+3.1": 3.1,
    " 4.25": 4.25,
    "7.5 ": 7.5,
    "2E1": 20.0,
    ".5": 0.5,
    "12.": 12.0,
    "-1.5e-03": -0.0015,
}
NUMBER_FORMATS |= {
    "0": 0.0,
    "-0": 0.0,
    "007": 7.0,
    "1e-999": 0.0,
    "+.5e+1": 5.0,
    "3.e0": 3.0,
}
BAD_CELLS = (
    "NA",
    "NaN",
    "inf",
    "-Infinity",
    "<0.01",
    "3.5f",
    "2d",
    "0x1p3",
    "1e999",
    "1e",
    "1.2.3",
    "1 2",
    "--1",
)
BAD_CELLS += (" ", ".", "-", "\t1", "1_0", "−0.4", "٣", "1 ", "9" * 400)

GENES = [str(gene) for gene in range(100, 160)]
CONTROL_GENE = GENES[0]
CONSTANT_GENE = GENES[-1]
ZERO_GENE = GENES[-2]
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_ARROW_TYPES["timestamp"] = pa.timestamp("us", "UTC")


def make_line_rows(
    files: Mapping[str, str | Sequence[str]],
) -> list[tuple[str, int, str]]:
    """Return a (file name, line number, text) row for each line of each file."""
    return [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(
            text.split("\n") if isinstance(text, str) else text, start=1
        )
    ]


def make_line_table(
    spark: SparkSession, files: str | Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of lines from a single string or a mapping of file names to contents."""
    return create_small_df(
        spark,
        make_line_rows({"input.csv": files} if isinstance(files, str) else files),
        LINES_SCHEMA,
    )


def read_written_lines(output_dir: str | Path) -> list[list[str]]:
    """Return the lines of each text part file under a job's output directory."""
    return [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(Path(output_dir).rglob("part-*.txt"))
    ]


def write_table(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )


def write_study(study_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a study directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(study_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(study_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a study with differentially expressed genes, skew (by file, patient and gene) and malformed records."""
    rng = random.Random(7)
    catalogue = _catalogue(rng)
    revised = [line for line in catalogue if not line.startswith(("3,", "5,"))]
    revised += [
        "5,regrouped,Human,2,101;120",
        "6,extended,Human,1,130",
        "900,new,Human,2,102;103",
    ]
    selections = {
        "main.csv": [
            "12.5",
            "10,note",
            "9",
            "9",
            "",
            "007",
            "7",
            " 4",
            "500",
            "501",
            "777",
            *map(str, range(11, 17)),
        ],
        "broad.csv": [str(cluster) for cluster in (*range(1, 20), 400, 401, 500)],
        "single.csv": ["2"],
        "useless.csv": ["777"],
    }
    return {
        "labeled_lines": _generate_matrix_lines(rng, labeled=True),
        "unlabeled_lines": _generate_matrix_lines(rng, labeled=False),
        "cluster_lines": make_line_rows(
            {"b.csv": catalogue[:30], "a.csv": catalogue[30:]}
        ),
        "revised_cluster_lines": make_line_rows({"next.csv": revised[::-1]}),
        "selection_lines": make_line_rows(selections),
        "training_lines": _generate_training_lines(rng),
        "gene_readings": _generate_readings(rng),
        "diagnosis_updates": _generate_updates(rng),
        "labeled_part_lines": _generate_part_lines(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, often the first or last microsecond of a month."""
    month_start = NEW_YEAR.replace(month=rng.choice([2, 3, 4, 7]))
    return month_start + rng.choice(
        [timedelta(), timedelta(microseconds=-1), timedelta(hours=rng.randrange(200))]
    )


def _random_diagnosis(rng: random.Random) -> str:
    return rng.choice(
        ["4", "4", "5", "1", "1", "1"] * 5
        + ["2", "2", "3", "", "NA", "4.0", " 4", "01"]
    )


def _level(
    rng: random.Random, gene: str, diagnosis: str | None, patient_effect: float = 0.0
) -> float:
    if gene in (CONSTANT_GENE, ZERO_GENE):
        return 0.1 if gene == CONSTANT_GENE else 0.0
    case_effect = (
        {0: 3.0, 1: -2.0}.get(int(gene or 2) % 5, 0.0)
        if diagnosis in ("4", "5")
        else 0.0
    )
    return round(
        rng.gauss(10 + case_effect + patient_effect * (gene in GENES[20:26]), 2), 2
    )


def _generate_matrix_lines(rng: random.Random, *, labeled: bool) -> list[tuple]:
    def format_line(id_field: str, label_field: str, values: Sequence[str]) -> str:
        return ",".join(
            [id_field, label_field, *values] if labeled else [id_field, *values]
        )

    def make_patient_line(genes: Sequence[str], patient_id: str) -> str:
        diagnosis = _random_diagnosis(rng)
        patient_effect = rng.gauss(0, 5)
        scale = rng.choice([1] * 30 + [1.5])
        cells = []
        for gene in genes:
            edge_case_cell = rng.choice(
                ["", "", rng.choice(BAD_CELLS), rng.choice(list(NUMBER_FORMATS))]
            )
            level = _level(rng, gene, diagnosis, patient_effect)
            is_constant = gene in (CONSTANT_GENE, ZERO_GENE)
            cells.append(
                str(level)
                if is_constant
                else (
                    edge_case_cell
                    if rng.random() < 0.06
                    else str(round(level * scale, 3))
                )
            )
        return format_line(
            patient_id,
            diagnosis,
            rng.choice([cells] * 15 + [cells[:5], [*cells, "1", "extra"]]),
        )

    patient_ids = iter(
        f"{rng.choice(['P', 'P', 'p', 'Ö', 'a;', ' '])}{number}"
        for number in range(0 if labeled else 200, 999)
    )
    files = {}
    for name, size in {
        "big.csv": 150,
        "last.csv": 40,
        "two heads.csv": 30,
        "ü/a+b=50%.csv": 25,
        "few.csv": 2,
    }.items():
        genes = rng.sample(GENES, 20 if size < 30 else 58)
        genes += [genes[0], "", "999x"[:3], ""] if name == "last.csv" else []
        lines = [
            make_patient_line(genes, next(patient_ids))
            for _ in range(size if labeled else size // 3)
        ]
        lines += [
            *lines[:2],
            make_patient_line(genes, "P3"),
            make_patient_line(genes, ""),
            "",
            "bare",
            format_line("blank", "4", [""] * 9),
        ]
        lines += [format_line("QC-POOL", "1", ["0.01"] * 7) for _ in range(size // 2)]
        header = format_line(
            "PATIENT_ID", CONTROL_GENE if name == "big.csv" else "dx", genes
        )
        lines.insert({"last.csv": len(lines), "two heads.csv": 4}.get(name, 0), header)
        files[name] = lines + (
            [header, format_line("PATIENT_ID", "dx", genes[::-1])]
            if name == "two heads.csv"
            else []
        )
    files["headless.csv"] = [
        make_patient_line(GENES, "lost"),
        make_patient_line(GENES, "P3"),
        "PATIENT_IDS,4,1",
        ",1,2",
    ]
    files["no patients.csv"] = [format_line("PATIENT_ID", "dx", ["100", "never"])]
    files["no genes.csv"] = ["PATIENT_ID", format_line("geneless", "4", ["1"])]
    rows = make_line_rows(files)
    rows += [
        ("big.csv", 250_000 + line_no, text)
        for name, line_no, text in rows
        if name == "big.csv"
    ][5:8]
    rng.shuffle(rows)
    return [
        (
            *row,
            rng.choice(["north", "north", "south", "unknown", None]),
            _random_timestamp(rng),
        )
        for row in rows
    ]


def _generate_part_lines(rng: random.Random) -> list[tuple]:
    """Split matrices into 16-line part files. ``part-10`` sorts before ``part-2``, and one matrix has no directory."""
    return [
        (
            f"{name}/part-{line_no // 16}".removeprefix("few.csv/"),
            line_no % 16 + 1,
            text,
            received_at,
        )
        for name, line_no, text, _, received_at in _generate_matrix_lines(
            rng, labeled=True
        )
    ]


def _catalogue(rng: random.Random) -> list[str]:
    cluster_genes = {
        str(cluster): rng.sample(GENES, rng.randint(1, 7)) for cluster in range(1, 31)
    }
    cluster_genes |= {
        cluster: [*cluster_genes[cluster], CONTROL_GENE]
        for cluster in map(str, range(1, 31, 3))
    }
    cluster_genes |= {str(100 + i * 7 % 12): GENES[i + 1 : i + 4] for i in range(12)}
    cluster_genes |= {
        cluster: cluster_genes["7"] for cluster in ("007", "70", "999999999999999999")
    }
    cluster_genes |= {
        "400": [CONSTANT_GENE],
        "401": [ZERO_GENE],
        "402": ["101", "101", "", "102"],
        "500": ["unmeasured"],
    }
    cluster_genes |= {"403": [CONTROL_GENE], "404": [CONTROL_GENE, "150"], "405": GENES}
    lines = [
        f"{cluster},name,Human,{len(genes)},{';'.join(genes)}"
        for cluster, genes in cluster_genes.items()
    ]
    lines += [
        "id,name,organism,size,genes",
        "",
        "31,cut,Human",
        "x1,name,Human,1,101",
        "1" * 19 + ",name,Human,1,101",
    ]
    lines += [
        "501,name,Mouse,1,101",
        "502,name,human,1,101",
        "503,name,Human ,1,101",
        "504,name,Human,0,;",
    ]
    return [
        *lines,
        "505,a,b,Human,1,101",
        "9,again,Human,2,140; 141,reviewed",
        lines[0],
    ]


def _generate_training_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(330):
        label = rng.randrange(2)
        values = [
            rng.gauss(2 * label, 1),
            rng.gauss(-label, 1),
            0.1,
            rng.gauss(500, 90),
            rng.random() * label,
        ]
        pairs = [
            f"{index}:{value:.3f}"
            for index, value in enumerate(values, 1)
            if index == 3 or rng.random() < 0.9
        ]
        lines.append(
            " ".join([rng.choice([f"{label}", f"{label}.0", f" +{label}e0 "]), *pairs])
        )
    invalid = [
        "",
        "   ",
        "# note",
        " #1 1:2",
        "2 1:1",
        "NA 1:1",
        "1 0:1",
        "1 2:1 1:1",
        "1 1:1 1:2",
        "1 1:nan",
        "1 1:",
    ]
    invalid += [
        "1 1",
        "1 :1",
        "1 1:2:3",
        "1 1234567:1",
        "1\t1:1",
        "1 99:1 x",
        "1 1:1e999",
        "1 -1:1",
        "1 +1:1",
    ]
    valid = ["-0 000003:.1", "1 3:1e-1   7:0", *lines[:1] * 40]
    return make_line_rows(
        {
            "a.txt": lines[:200] + invalid,
            "b.txt": lines[200:] + valid,
            "dirt.txt": invalid,
        }
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    patients = [(f"R{number}", _random_diagnosis(rng)) for number in range(80)] + [
        ("R1", "1"),
        ("R1", "5"),
        ("R2", None),
    ]
    patients += [
        (None, "4"),
        ("", "4"),
        ("PATIENT_ID", "1"),
        ("a,b", "4"),
        ("a\nb", "1"),
        ("R3", "4\r"),
        ("R2", ""),
    ]
    rows = []
    for reading_id in range(2500):
        patient_id, diagnosis = rng.choice(patients)
        gene = rng.choice([*GENES, *[CONTROL_GENE] * 30])
        level = rng.choice(
            [_level(rng, gene, diagnosis)] * 40
            + [None, float("nan"), float("-inf"), -1.5]
        )
        measured_at = _random_timestamp(rng)
        delay = rng.choice(
            [
                timedelta(hours=1),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(40),
            ]
        )
        gene = rng.choice([gene] * 60 + [None, "", "1,2", "Ö", "\U0001f9ec", "Ａ"])
        event_time = rng.choice([measured_at] * 50 + [None])
        rows.append(
            (
                reading_id,
                patient_id,
                diagnosis,
                gene,
                level,
                event_time,
                measured_at + delay,
            )
        )
    return rows + rng.choices(rows, k=200)


def _generate_updates(rng: random.Random) -> list[tuple]:
    patient_ids = (
        [f"P{number}" for number in range(90)]
        + ["QC-POOL"] * 45
        + [None, "", "stranger", "lost", "bare"]
    )
    rows = [
        (
            update_id,
            rng.choice(patient_ids),
            rng.choice([_random_diagnosis(rng)] * 15 + [None]),
            rng.choice([_random_timestamp(rng)] * 15 + [None]),
            _random_timestamp(rng),
        )
        for update_id in range(200)
    ]
    return rows + rng.choices(rows, k=20)
