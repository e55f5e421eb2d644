"""Tests for CSV and JSON parsing. All inputs are synthetic, and most are intentionally malformed."""

import gzip
import json

import pytest

from ebbwatch.execution import create_small_dataframe
from ebbwatch.plans.intake import ingest_csv_folder, ingest_lines, score_files_ingest
from ebbwatch.schema import SNAPSHOT_SCHEMA
from ebbwatch.sources import reports
from ebbwatch.sources.tables import read_snapshots
from tests.builders import make_csv_line, write_rows

HEADER = ",".join(SNAPSHOT_SCHEMA.names)

LINES = [
    (HEADER, "header"),
    ('"numero_de_cliente",cut', "header"),
    ("numero_de_clientes", "field_count"),
    ("", "blank"),
    ("   \r", "blank"),
    (make_csv_line() + "\r", "ok"),
    (
        make_csv_line(
            customer='"+7"', mcuentas_saldo="-.5e1", cmobile_app_trx='" 1,5 ""x"" "'
        ),
        "ok",
    ),
    (
        make_csv_line(customer=2**63 - 1, cliente_edad=-(2**31), cmobile_app_trx=" ñ "),
        "ok",
    ),
    (make_csv_line(cliente_edad='""', cmobile_app_trx='""'), "ok"),
    (make_csv_line(cmobile_app_trx="x" * 100_000), "ok"),
    (make_csv_line()[:-1], "field_count"),
    (make_csv_line() + ",", "field_count"),
    (make_csv_line() * 400, "field_count"),
    (make_csv_line(cmobile_app_trx='"never closed'), "field_count"),
    *(
        (make_csv_line(mcuentas_saldo=x), "bad_number")
        for x in ("NaN", "1e999", '"1,5"', "1d", " 1")
    ),
    *(
        (make_csv_line(cliente_edad=age), "bad_number")
        for age in ("41.5", "1e2", 2**31, "-")
    ),
    (make_csv_line(customer=2**63, month=""), "bad_number"),
    (make_csv_line(customer=""), "bad_key"),
    *(
        (make_csv_line(month=month), "bad_key")
        for month in ("", 202113, 202100, 2101, -202101)
    ),
]


def test_each_line_gets_the_first_matching_status(spark, store):
    rows = [
        ("a.csv", line_number, None, text)
        for line_number, (text, _) in enumerate(LINES, 1)
    ]
    schema = "archivo string, nro_linea bigint, recibido timestamp, texto string"
    actual = (
        ingest_lines(create_small_dataframe(spark, rows, schema), store)
        .orderBy("nro_linea")
        .collect()
    )

    assert [row.estado for row in actual] == [status for _, status in LINES]
    assert [tuple(row)[3:] for row in actual[5:9]] == [
        (1, 202101, None, None, 152),
        (7, 202101, -5.0, ' 1,5 "x" ', 150),
        (2**63 - 1, 202101, None, " ñ ", 150),
        (1, 202101, None, None, 152),
    ]
    assert all(tuple(row)[3:] == (None,) * 5 for row in actual if row.estado != "ok")
    snapshots_df = store.read("delivered_snapshots")
    assert snapshots_df.schema[:154] == SNAPSHOT_SCHEMA and snapshots_df.count() == 5
    quarantined = {
        (row.texto, row.estado) for row in store.read("quarantine").collect()
    }
    assert quarantined == {
        line for line in LINES if line[1] not in ("ok", "blank", "header")
    }


@pytest.fixture
def small_file_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_sequential_across_file_splits(
    spark, store, tmp_path, small_file_blocks
):
    text = "\r\n".join(
        [
            HEADER,
            "",
            *(make_csv_line(customer=line_number) for line_number in range(3, 100)),
        ]
    )
    input_dir = tmp_path / "in box"
    (input_dir / "late").mkdir(parents=True)
    (input_dir / "a+b c.csv").write_text(text)
    (input_dir / "late" / "a.csv.gz").write_bytes(gzip.compress(text.encode()))

    actual = ingest_csv_folder(spark, str(input_dir), store.root).collect()

    assert sorted((row.archivo, row.nro_linea) for row in actual) == [
        (name, line_number)
        for name in ("a+b c.csv", "late/a.csv.gz")
        for line_number in range(1, 100)
    ]
    assert all(
        row.numero_de_cliente == row.nro_linea for row in actual if row.nro_linea > 2
    )


def test_validates_score_file_headers_and_lines(spark, store, tmp_path):
    files = {
        "a/202106/x.csv": [
            ("predicted,Predicted,numero_de_cliente\r", None),
            ("x,nan,1", "bad_score"),
            ("x,5e-1,1\r", "ok"),
            ("x,1,001", "repeat"),
            ("x,1.01,2", "bad_score"),
            ("x, 0.5,2", "bad_score"),
            ("x,0.5,-2", "bad_customer"),
            (f"x,bad,{2**63}", "bad_customer"),
            ("", "field_count"),
        ],
        "b/202107/no_score.csv": [
            ("numero_de_cliente,PREDICTED", None),
            ("1,0.5", "bad_header"),
        ],
    }
    lines = [
        {"archivo": name, "nro_linea": line_number, "texto": text, "expected": status}
        for name, content in files.items()
        for line_number, (text, status) in enumerate(content, 1)
    ]
    lines.append(
        {
            "archivo": "headless",
            "nro_linea": 2,
            "texto": "1,1",
            "expected": "bad_header",
        }
    )
    write_rows(tmp_path / "score_file_lines.parquet", lines)

    actual = score_files_ingest(spark, str(tmp_path), store.root).collect()

    assert {(row.archivo, row.nro_linea): row.estado for row in actual} == {
        (line["archivo"], line["nro_linea"]): line["expected"]
        for line in lines
        if line["expected"]
    }
    assert store.read("scores").collect() == [("a", 1, 202106, 0.5, "a/202106/x.csv")]
    assert store.read("score_quarantine").count() == len(actual) - 1
    rejected_files = {row.archivo for row in store.read("rejected_files").collect()}
    assert rejected_files == {"b/202107/no_score.csv", "headless"}


def test_only_well_formed_json_objects_are_parsed_as_reports(spark):
    metrics = {"ganancia_media_meseta": 5, "lista_i": ["b", "a"]}
    valid_doc = json.dumps(
        {
            "07": {
                "202106": metrics,
                "202107": {"ganancia_media_meseta": float("nan")},
            },
            "empty": {},
            "null": None,
        }
    )
    malformed_docs = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_doc}]",
        valid_doc[:-1],
        valid_doc + "x",
        valid_doc + valid_doc,
    ]
    malformed_docs += [f"{valid_doc},{valid_doc}", valid_doc + "]", valid_doc + "}"]
    documents = enumerate([valid_doc, "{}", *malformed_docs])
    reports_df = create_small_dataframe(
        spark, documents, "informe_id long, documento string"
    )

    assert sorted(
        reports.parse_report_entries(reports_df, [202106, 202107]).collect()
    ) == [
        (0, "07", 5.0, ["b", "a"], None, None),
        (0, "empty", None, None, None, None),
        (0, "null", None, None, None, None),
    ]
    malformed_ids = {
        row.informe_id for row in reports.find_malformed_reports(reports_df).collect()
    }
    assert malformed_ids == set(range(2, 2 + len(malformed_docs)))


def test_reads_snapshots_from_gzipped_csv(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customer_months"):
        read_snapshots(spark, str(tmp_path))
    line = make_csv_line(mcuentas_saldo=2.5, cmobile_app_trx='"1,5"')
    text = "\n".join([HEADER.title(), line, line])
    (tmp_path / "customer_months.csv.gz").write_bytes(gzip.compress(text.encode()))
    (row,) = read_snapshots(spark, str(tmp_path)).collect()
    assert (row.foto_mes, row.mcuentas_saldo, row.cmobile_app_trx) == (
        202101,
        2.5,
        "1,5",
    )
