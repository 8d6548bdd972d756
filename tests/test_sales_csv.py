"""The sales CSV reader on small files that the tests write."""

import datetime as dt
import random
from decimal import Decimal

from panelcast.sources import sales_csv
from tests.generated_code import longest_method

HEADER = "vendedor,mes,ano,data,pedido_id,categoria,receita_liquida,ticket_medio,margem_pct,qtd_itens"


def test_files_are_read_by_column_name(spark, tmp_path):
    folder, out = tmp_path / "files", tmp_path / "out"
    folder.mkdir()
    (folder / "a.csv").write_bytes(("﻿" + HEADER + "\r\n"
                                    'Ana,1.0,2024,2024-01-31,P1,"Cama, ""Mesa""\n e Banho",10.50,NaN,N/A,3.0\r\n\r\n'
                                    "Ana,1,2024,2024-02-31,P2,x,1,1,1,1\r\n"
                                    "Ana,1,2024,,P3,x,1,1,1,1,surplus\r\n"
                                    "Ana,2,2024,None,P4, x ,-1").encode())
    (folder / "b.csv").write_text("pedido_id,data\n1,2024-01-01\n")
    got = sales_csv.ingest(spark, f"file://{folder}", f"file://{out}").orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [
        ("P1", dt.date(2024, 1, 31), 2024, 1, 'Cama, "Mesa"\n e Banho', Decimal("10.50"), None, None, 3),
        ("P4", None, 2024, 2, " x ", Decimal("-1.00"), None, None, None)]
    rejected = spark.read.parquet(f"file://{out}/rejected_files").collect()
    assert [tuple(r) for r in rejected] == [("b.csv", "ano")]
    aside = spark.read.parquet(f"file://{out}/set_aside").collect()
    assert {(r.pedido_id, r.reason) for r in aside} == {("P2", "invalid order_date"), ("P3", "surplus fields")}


def test_large_files_are_read_in_ranges(spark, tmp_path):
    """Quoted line breaks, doubled quotes and odd line ends give the same records at any size of range."""
    r = random.Random(3)
    remarks = ['"two\nlines"', '"a ""quoted""\n\n word, and more"', '5" pipe', '"ends\r\nhere"x', "", "plain é" * 9, '"\n"', '"' + "long\n" * 40 + '"']
    folder = tmp_path / "files"
    folder.mkdir()
    for k, end in enumerate(["\n", "\r\n", "\r"]):
        lines = [f"{r.choice(remarks)},1,2024,2024-01-{i % 28 + 1:02},P{k}-{i},c,{i}.50,1,1,1" + ",surplus" * (i % 17 == 0) for i in range(120)]
        (folder / f"f{k}.csv").write_bytes((HEADER + end + end.join(lines) + end * (k % 2)).encode())
    (folder / "bad.csv").write_text("pedido_id,data\n" + "1,2024-01-01\n" * 50)
    (folder / "blank.csv").write_text("\n")
    whole = sorted(map(str, sales_csv.raw_records(spark, f"file://{folder}").collect()))
    assert len(whole) == 3 * 120 + 2
    for size in (37, 400):
        assert sorted(map(str, sales_csv.raw_records(spark, f"file://{folder}", size).collect())) == whole


def test_records_are_typed_by_compiled_code(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\nAna,1,2024,2024-01-31,P1,x,1,1,1,1\n")
    assert longest_method(sales_csv.typed_records(sales_csv.raw_records(spark, f"file://{tmp_path}"))) < 8000
