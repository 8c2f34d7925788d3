"""Tests for file ingestion. All lines and sheets, including malformed ones, are synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from pathlib import Path
from zipfile import ZipFile

import pytest

from ledgerwatch.loads.intake import file_intake_and_archive, read_spreadsheet_feeds
from ledgerwatch.loads.transactions import FACT, QUARANTINE_TABLE, load_transactions
from ledgerwatch.sources.inbox import Inbox
from ledgerwatch.sources.line_files import WINDOWS_LINES_SETTING, read_lines
from ledgerwatch.sources.warehouse import Warehouse
from tests.support import HEADER, assert_rows, assert_table, write_table

LINE = "1;2024-04-01 10:00:00;5,00;K;PAYMENT;SUCCESS;A"
OOXML_BASE_URI = "http://schemas.openxmlformats.org"
SPREADSHEET_XMLNS = f'xmlns="{OOXML_BASE_URI}/spreadsheetml/2006/main"'


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def write_workbook(
    path: Path, rows: list[str], shared_strings: str = "", options: str = ""
) -> None:
    """Write an Excel-style XLSX workbook whose first sheet is sheet2.xml, not sheet1.xml."""
    header = '<c t="inlineStr"><is><t>header</t></is></c>'
    rows_xml = "".join(f"<row>{cells}</row>" for cells in [header, *rows])
    parts = {
        "workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{OOXML_BASE_URI}/officeDocument/2006/relationships">'
        f'<workbookPr {options}/><sheets><sheet sheetId="7" r:id="b"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/sheet2.xml"/></Relationships>',
        "sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    with ZipFile(path, "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(f"xl/{name}", text)


def read_all(spark, inbox_dir, feed):
    inbox = Inbox(spark, inbox_dir)
    return feed.read(inbox, feed.waiting(inbox))


def test_parses_fields_by_position_and_quarantines_malformed_lines(
    spark, empty_dir, inbox, tmp_path
):
    lines = [
        LINE.replace("1;", "a header that looks like data;", 1),
        '007;2024-03-10 02:30:00;1234,5; K ;"x";reject;T',
        ";;-3;;;;",
        "",
        LINE.replace("04-01", "02-30"),
        LINE.replace("5,00", "1.200,00"),
        LINE + ";",
    ]
    (inbox / "transactions_a+b 1%.csv").write_text("\n".join(lines))
    loaded_df = load_transactions(spark, empty_dir, inbox, tmp_path / "warehouse")
    expected = [
        ("007", "2024-03-10 02:30:00", " K ", '"x"', "1234.50", "reject", "T"),
        (None, None, None, None, "-3.00", None, None),
    ]
    assert_table(loaded_df, FACT, expected)
    reasons = enumerate(["field count", "time", "amount", "field count"], 4)
    assert_rows(
        Warehouse(spark, tmp_path / "warehouse")[QUARANTINE_TABLE],
        [
            ("transactions_a+b 1%.csv", line_no, lines[line_no - 1], reason)
            for line_no, reason in reasons
        ],
    )


def test_preserves_line_numbers_across_file_splits(spark, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = [
        "x" * 2000 if line_no == 50 else f"line\r{line_no}" for line_no in range(1, 301)
    ]
    (inbox / "unix_2024-04-01").write_bytes("\n".join(lines).encode())
    (inbox / "windows").write_bytes("\r\n".join([*lines, ""]).encode())
    mtime = datetime(2024, 4, 2, 1, tzinfo=timezone.utc).timestamp()
    os.utime(inbox / "windows", (mtime, mtime))
    source = Inbox(session, inbox)
    unix_file, windows_file = pending_files = source.waiting()
    assert list(map(source.days.of, pending_files)) == [
        date(2024, 4, 1),
        date(2024, 4, 2),
    ]

    def expected_rows(file, suffix: str = "") -> list[tuple]:
        file_date = source.days.of(file)
        return [
            (file.name, file_date, line_no, line + suffix)
            for line_no, line in enumerate(lines, 1)
        ]

    assert_rows(
        read_lines(source, pending_files),
        expected_rows(unix_file) + expected_rows(windows_file, "\r"),
    )
    session.conf.set(WINDOWS_LINES_SETTING, "true")
    assert_rows(
        read_lines(source, pending_files),
        expected_rows(unix_file) + expected_rows(windows_file),
    )


def test_intake_ingests_each_matching_file_once_and_archives_it(spark, inbox, tmp_path):
    content = f"{HEADER}\n{LINE}\n\n"
    unmatched_names = ["Transactions_1.csv", "transactions_1.txt"]
    for name in ["transactions_1.csv", *unmatched_names]:
        (inbox / name).write_text(content)
    (inbox / "transactions_2.csv").write_text(HEADER)

    def run_intake():
        return file_intake_and_archive(
            spark, inbox, tmp_path / "warehouse", tmp_path / "archive"
        )

    dates = date(2024, 4, 1), date(2024, 3, 31)
    first_summary = ("transactions_1.csv", "transactions_1.csv.backup", 2, 1, *dates)
    second_summary = (
        "transactions_2.csv",
        "transactions_2.csv.backup",
        0,
        0,
        None,
        None,
    )
    assert_rows(run_intake(), [first_summary, second_summary])
    assert sorted(file.name for file in inbox.iterdir()) == unmatched_names
    assert run_intake().isEmpty()
    assert Warehouse(spark, tmp_path / "warehouse")["transaction_lines"].count() == 4
    (inbox / "transactions_1.csv").write_text(HEADER)
    assert_rows(
        run_intake().select("archived_name"), [("transactions_1.csv.1.backup",)]
    )
    assert (tmp_path / "archive" / "transactions_1.csv.backup").read_text() == content


def test_files_stay_in_the_inbox_if_staging_fails(spark, inbox, tmp_path, monkeypatch):
    (inbox / "transactions_1.csv").write_text(HEADER)
    monkeypatch.setattr(Warehouse, "publish", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        file_intake_and_archive(
            spark, inbox, tmp_path / "warehouse", tmp_path / "archive"
        )
    assert (inbox / "transactions_1.csv").exists()


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Inbox(spark, tmp_path / "misspelt")


def test_stages_sheets_in_all_formats_and_date_systems(spark, inbox, tmp_path):
    cells = [
        "<c><v>45383.75</v></c>",
        "<c><v>1</v></c>",
        '<c t="d"><v>1850-05-06T00:00</v></c>',
    ]
    write_workbook(inbox / "passport_blacklist_2024-04-01.xlsx", cells)
    write_workbook(
        inbox / "passport_blacklist_2024-04-02.xlsx", cells[1:2], options='date1904="1"'
    )
    (inbox / "passport_blacklist_2024-04-03.csv").write_text(
        'date;passport\n2024-01-02;"0;""1"\n'
    )
    (inbox / "passport_blacklist_2024-04-05.xlsx.part").write_text("still being sent")
    blacklist_rows = [("2024-01-03", "02", None)]
    write_table(
        inbox / "passport_blacklist_2024-04-04.parquet",
        "blacklist_sheets",
        blacklist_rows,
    )
    expected = [
        ("2024-04-01", None, "2024-04-01"),
        ("1900-01-01", None, "2024-04-01"),
        ("1850-05-06", None, "2024-04-01"),
        ("1904-01-02", None, "2024-04-02"),
        ("2024-01-02", '0;"1', "2024-04-03"),
        ("2024-01-03", "02", "2024-04-04"),
    ]
    staged_df = read_spreadsheet_feeds(spark, inbox, tmp_path / "warehouse")
    assert_rows(staged_df.groupBy("feed").count(), [("blacklist", 6)])
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert_table(warehouse["blacklist_sheets"], "blacklist_sheets", expected)
    assert warehouse["terminal_sheets"].isEmpty()
