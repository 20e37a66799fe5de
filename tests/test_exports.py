"""Test CSV export ingestion. All files, including the malformed ones, are synthetic."""

import random

import pytest

from ledgerloom.schema import RAW_COLUMNS
from ledgerloom.sources import exports as export_reader
from ledgerloom.sources.exports import HEADER_NAMES, read_exports, ingest_uploads
from tests.support import HEADER, make_table_df, collect_tuples, make_upload

USUAL_WIDTH = 10
RECORD = "05/03/2025,TEA,1,05/03/2025,10,,90"
FULL_HEADER = "closing_balance,date,deposit,narration,ref_no,value_date,withdrawal"


@pytest.fixture(params=["whole", "split"])
def either_reader(request, monkeypatch):
    """Run with both the whole-file reader and the split reader for files too large for one task."""
    if request.param == "split":
        monkeypatch.setattr(export_reader, "LARGEST_WHOLE_FILE", 0)


def random_export(rng, extra_column_counts):
    """Return randomly formatted CSV text and its expected raw cell values."""
    header = [rng.choice(names) for names in HEADER_NAMES.values()]
    header += rng.choices(
        ["Branch", "", "Date", "a,b"], k=rng.choice(extra_column_counts)
    )
    rng.shuffle(header)
    column_indices = [
        min(i for i, name in enumerate(header) if name in names)
        for names in HEADER_NAMES.values()
    ]
    tokens = [
        "a",
        "é",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        "#",
        "\0",
        "NA",
        "x" * 3000,
    ]
    widths = [len(header)] * 5 + [1, 2, USUAL_WIDTH, len(header) + 3]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.choice(widths))
        ]
        for _ in range(rng.randrange(15))
    ]

    def format_record(record):
        quote_all = rng.random() < 0.3 or len(record) == 1
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if quote_all or set(cell) & set(',"\n')
                else cell
            )
            for cell in record
        )

    lines = []
    for record in [header, *records]:
        lines += [*rng.choice([[], [], [], [""], ["   "]]), format_record(record)]
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\ufeff"])
        + newline.join(lines)
        + rng.choice(["", newline, newline + " "])
    )
    return text, [
        [(record[i:] or [""])[0] for i in column_indices] for record in records
    ]


@pytest.mark.usefixtures("either_reader")
@pytest.mark.parametrize(
    "extra_columns",
    [(0, 1, USUAL_WIDTH - 7), (0, USUAL_WIDTH - 6, 40)],
    ids=["usual", "wide"],
)
def test_preserves_cells_across_layouts_quoting_and_line_endings(
    spark, tmp_path, extra_columns
):
    rng = random.Random(0)
    files = [random_export(rng, extra_columns) for _ in range(120)]
    uploads = [make_upload(file_id, text) for file_id, (text, _) in enumerate(files)]
    exports = ingest_uploads(
        make_table_df(spark, "statement_files", uploads), str(tmp_path)
    )
    assert exports.refused.isEmpty()
    assert collect_tuples(exports.lines.fillna(""), "file_id", *RAW_COLUMNS) == sorted(
        (file_id, *record)
        for file_id, (_, records) in enumerate(files)
        for record in records
    )


@pytest.mark.usefixtures("either_reader")
def test_validates_each_file_independently(spark, tmp_path):
    expected = {
        f"{HEADER}\n{RECORD}\n{HEADER}\n,,,,,,\n  ,\n\t\n": ("ok", None, 5, 4),
        f"{HEADER}\n {',' * (USUAL_WIDTH - 1)}": ("ok", None, 1, 1),
        HEADER: ("ok", None, 0, 0),
        None: ("missing", None, None, None),
        "": ("bad_header", FULL_HEADER, None, None),
        "\ufeff \r\n\n": ("bad_header", FULL_HEADER, None, None),
        f"Statement\n{HEADER}\n{RECORD}": ("bad_header", FULL_HEADER, None, None),
        f'"never closed\n{HEADER}\n{RECORD}': ("bad_header", FULL_HEADER, None, None),
        "\r".join([HEADER, *[RECORD] * 5000]): (
            "bad_header",
            "closing_balance",
            None,
            None,
        ),
        "," * 30_000: ("bad_header", FULL_HEADER, None, None),
        HEADER.replace(",", ";"): ("bad_header", FULL_HEADER, None, None),
        HEADER.replace("Date", "DATE")
        + " ": ("bad_header", "closing_balance,date", None, None),
    }
    uploads = [make_upload(file_id, text) for file_id, text in enumerate(expected)]
    exports = ingest_uploads(
        make_table_df(spark, "statement_files", uploads), str(tmp_path)
    )
    columns = ("file_id", "status", "missing_columns", "records", "dropped_records")
    assert [row[1:] for row in collect_tuples(exports.verdicts(), *columns)] == list(
        expected.values()
    )


def test_writes_uploads_to_landing_directory_byte_for_byte(spark, tmp_path):
    text = f"\ufeff{HEADER}\r\n{RECORD}"
    uploads_df = make_table_df(
        spark, "statement_files", [make_upload(-5, text, account_id=2**62)]
    )
    exports = ingest_uploads(uploads_df, str(tmp_path / "landing [1] 50%"))
    (landed_file,) = tmp_path.rglob("*.csv")
    assert landed_file.read_bytes() == text.encode()
    assert collect_tuples(exports.lines, "file_id", "account_id") == [(-5, 2**62)]


def test_reads_each_csv_file_in_directory_recursively(spark, tmp_path):
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "march [1] 5%+.CSV").write_text(f"{HEADER}\n{RECORD}\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("not an export")
    assert collect_tuples(
        read_exports(spark, str(tmp_path)).verdicts(), "file", "status", "records"
    ) == [
        (str(tmp_path / "empty.csv"), "bad_header", None),
        (str(tmp_path / "older" / "march [1] 5%+.CSV"), "ok", 1),
    ]


def test_file_with_oversized_record_does_not_block_other_files(spark, tmp_path):
    (tmp_path / "endless.csv").write_bytes(
        "\r".join([HEADER, *[RECORD] * 45_000]).encode()
    )
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{RECORD}\n")
    assert collect_tuples(
        read_exports(spark, str(tmp_path)).verdicts(), "file", "status", "records"
    ) == [
        (str(tmp_path / "endless.csv"), "bad_header", None),
        (str(tmp_path / "good.csv"), "ok", 1),
    ]


@pytest.mark.usefixtures("either_reader")
def test_preserves_cells_and_line_numbers_across_input_splits(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "4096")
    styles = {
        '"TEA, {}"': "TEA, {}",
        '"TEA\n\n""HOT"",\n{}\n"': 'TEA\n\n"HOT",\n{}\n',
        'A 5" PIPE {}': 'A 5" PIPE {}',
    }
    line_styles = list(enumerate(random.Random(0).choices(list(styles), k=600), 1))
    records = [
        RECORD.replace("TEA", style.format(line_no)) for line_no, style in line_styles
    ]
    (tmp_path / "large.csv").write_bytes(
        "\r\n".join(["\ufeff" + HEADER, *records]).encode()
    )
    lines_df = read_exports(spark, str(tmp_path / "large.csv")).lines
    assert collect_tuples(lines_df, "line_no", "narration", "closing_balance") == [
        (line_no, styles[style].format(line_no), "90") for line_no, style in line_styles
    ]
