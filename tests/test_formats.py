"""Tests for custom file formats, directory reads and workbook edge cases."""

import io
from functools import partial
from zipfile import ZIP_DEFLATED, ZipFile

from isopleth.deliveries import decoding, delimited, readers, workbooks
from isopleth.deliveries.formats import (
    Field,
    Workbook,
    YearWideText,
    ZippedCsv,
    get_data_rows,
    get_diagnoses,
    explode_year_cells,
)
from isopleth.deliveries.kinds import read_delivery_files
from tests.files import archive, deliveries, build_index_archive, workbook
from tests.support import assert_rows_equal, collect_rows


def test_reads_zipped_csv_from_directory(spark, tmp_path):
    projections = "Time,LocID,Total.1Jan\n2050,562,66.1\n"
    (tmp_path / "a.zip").write_bytes(archive({"medium.csv": projections}))
    (tmp_path / "b.zip").write_bytes(archive({"high.csv": ""}))
    fields = [
        Field("LocID", "loc_id", "bigint"),
        Field("Total.1Jan", "people.k", "double"),
    ]
    decoded_df = ZippedCsv(["medium.csv"], fields).decode(
        read_delivery_files(spark, str(tmp_path), "zip")
    )
    assert collect_rows(get_data_rows(decoded_df).select("loc_id", "`people.k`")) == [
        (562, 66.1)
    ]
    diagnoses_df = get_diagnoses(decoded_df).select("status", "detail")
    assert_rows_equal(
        diagnoses_df, [("ok", None), ("incomplete", "no member 'medium.csv'")]
    )


def test_year_wide_text_supports_custom_delimiters(table):
    files_df = table("source_files", deliveries("text", b"code|2020|2021\nA|1|\n"))
    rows_df = get_data_rows(
        YearWideText([Field("code", "code")], "|", "\n").decode(files_df)
    )
    cells_df = explode_year_cells(rows_df).select("code", "year", "cell")
    assert_rows_equal(cells_df, [("A", 2020, "1"), ("A", 2021, None)])


def test_workbook_parses_rich_text_formula_blank_and_error_cells(table):
    def inline_cell(value, address=""):
        return f'<c {address} t="inlineStr"><is>{value}</is></c>'

    sheet_xml = (
        f"""<row>{inline_cell("<t>Code</t>")}{inline_cell("<t>Amount</t>", 'r="AB1"')}</row>"""
        f"<row>{inline_cell('<r><rPr/><t>Ni</t></r><r><t>ger</t></r><rPh><t>guide</t></rPh>')}"
        '<c r="AA2" s="1"/><c><f>1+1</f><v>2.0</v></c></row>'
        '<row r="5"><c r="A5" s="1"/></row>'
        '<row><c r="A6" t="str"><v>sum</v></c><c r="AB6" t="e"><v>#DIV/0!</v></c></row>'
    )
    file_format = Workbook(
        [Field("Code", "code"), Field("Amount", "amount", "int")], sheets=["List"]
    )
    files_df = table(
        "source_files", deliveries("book", workbook({"Cover": [], "List": sheet_xml}))
    )
    rows_df = get_data_rows(file_format.decode(files_df)).select(
        "row_no", "code", "amount"
    )
    assert_rows_equal(rows_df, [(2, "Niger", 2), (6, "sum", None)])


def test_reads_large_files_without_truncation(table):
    years = range(30_000)
    xlsx_bytes = workbook(
        {"data": [["Year", "Code"], *([year, f"C{year}"] for year in years)]}
    )
    file_format = Workbook([Field("Year", "year", "int"), Field("Code", "code")])
    rows_df = get_data_rows(
        file_format.decode(table("source_files", deliveries("book", xlsx_bytes)))
    )
    assert_rows_equal(
        rows_df.select("year", "code"), [(year, f"C{year}") for year in years]
    )

    note = '"' + 'line ""x"",\n' * 50_000 + '"'
    csv_text = f"Year,HadCRUT5 (degC),Note\n-1,0,{note}\n" + "".join(
        f"{year},1,\n" for year in years
    )
    files_df = table("source_files", deliveries("temperature_csv", csv_text.encode()))
    readings_df = readers.read_temperatures(files_df).rows.select("row_no", "year")
    assert_rows_equal(readings_df, enumerate([-1, *years], 1))


def test_rejection_details_identify_cause(table):
    duplicate_csv = "ISO3,Name,2020\nAAA,Aa,1\nAAA,Aa,2\n"
    archives = (
        build_index_archive(food=None),
        build_index_archive(water="ISO3\nA\n"),
        build_index_archive(gain=duplicate_csv),
    )
    files_df = table("source_files", deliveries("index_zip", *archives))
    rejected_df = readers.read_index_archives(files_df).rejected
    assert collect_rows(rejected_df.orderBy("file_id").select("detail")) == [
        ("no member 'resources/vulnerability/food.csv'",),
        (
            "resources/vulnerability/water.csv differs from resources/gain/gain.csv in length",
        ),
        ("resources/gain/gain.csv repeats a code",),
    ]
    file_format = Workbook([Field("Code", "code")], sheets=["List"])
    contents = workbook({"Cover": []}), workbook({"List": []})
    workbooks_df = table("source_files", deliveries("book", *contents))
    details_df = get_diagnoses(file_format.decode(workbooks_df)).select("detail")
    assert_rows_equal(
        details_df, [("no sheet 'List'",), ("sheet 'List' has no header 'Code'",)]
    )


def test_reads_zip_member_over_2gb_in_small_chunks():
    buffer = io.BytesIO()
    lines = (b"7," + b"x" * 2**16 + b"\n") * 256
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as zip_file:
        with zip_file.open("big.csv", "w", force_zip64=True) as member:
            member.writelines([b"n,note\n", *[lines] * 129])
    selection = delimited.ColumnSelection({"note": "note"})
    reader = partial(
        delimited.read_zipped_csv, members=["big.csv"], selection=selection
    )
    status, _, chunks = decoding.examine(buffer.getvalue(), reader)
    chunk_sizes = [len(chunk["note"]) for chunk in chunks]
    assert status == "ok" and sum(chunk_sizes) == 129 * 256 and max(chunk_sizes) <= 64


def test_large_file_with_trailing_corruption_returns_no_rows(monkeypatch):
    monkeypatch.setattr(workbooks, "CHUNK_BYTES", 100)
    rows_xml = "".join(f"<row><c><v>{n}</v></c></row>" for n in range(30_000))
    read_workbook = partial(
        workbooks.read_sheets, sheets=None, header_row=1, fields={"n": "0"}, needed=[]
    )
    assert (
        sum(len(chunk["n"]) for chunk in read_workbook(workbook({"s": rows_xml})))
        == 29_999
    )
    assert decoding.examine(workbook({"s": rows_xml + "<row>"}), read_workbook)[
        ::2
    ] == ("damaged", ())
    read_zip = partial(
        delimited.read_zipped_csv, members="ab", selection=delimited.ColumnSelection({})
    )
    corrupt_zip = archive({"a": "n\n1\n", "b": b"1\n" * 2**22 + b"\xff"})
    assert decoding.examine(corrupt_zip, read_zip)[::2] == ("damaged", ())
