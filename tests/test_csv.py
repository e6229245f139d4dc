"""Tests for batch and streaming ingestion of authorization CSVs. Lines are synthetic, many deliberately malformed."""

from cardlens.runtime import create_local_dataframe
from cardlens.sources.authorization_csv import (
    get_accepted_rows,
    ingest_folder,
    count_lines_by_status,
    parse_lines,
    get_quarantined_lines,
)
from cardlens.streaming.fraud import watch_csv_folder

HEADER = ",".join(
    [*(f"V{number}" for number in range(1, 29)), "Amount", "Time", "Class"]
)


def make_csv_line(v1="1", amount="9.5", time="60", label="0"):
    return ",".join([v1, *["2"] * 27, amount, time, label])


INVALID_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "-1e999",
    "1.5d",
    "0x1p3",
    "1 2",
    '1"2',
    "1e",
    ".",
    "+",
]
INVALID_NUMBERS += ["\N{ARABIC-INDIC DIGIT THREE}", "\t1", "1\N{NEXT LINE}"]
EXPECTED_STATUSES = {
    "": "skipped",
    ' ""\r': "skipped",
    HEADER: "skipped",
    ' "V1" ': "skipped",
    HEADER.lower(): "not_number",
    "V10,1": "field_count",
    ",": "field_count",
    make_csv_line() + ",": "field_count",
    make_csv_line(amount='"1,000"'): "field_count",
    **{make_csv_line(v1=text): "not_number" for text in INVALID_NUMBERS},
    make_csv_line(label="0\N{LINE SEPARATOR}"): "not_number",
    make_csv_line(amount="-1", label="x"): "not_number",
    make_csv_line(amount="-0.01", label="2"): "negative",
    make_csv_line(time="-1e-3"): "negative",
    make_csv_line(label="0.5"): "bad_label",
    make_csv_line(v1=' "-.5E+1" ', amount="-0", time="+7.", label="1.0\r"): "accepted",
}


def collect_accepted_amounts(parsed_df):
    return sorted(get_accepted_rows(parsed_df).select("amount", "file_name").collect())


def test_parse_lines_assigns_first_matching_status(spark):
    lines_df = create_local_dataframe(
        spark,
        [(text, text) for text in EXPECTED_STATUSES],
        "file_name string, raw_line string",
    )
    parsed_df = parse_lines(lines_df.repartition(2))
    assert (
        dict(parsed_df.select("file_name", "line_status").collect())
        == EXPECTED_STATUSES
    )
    assert get_accepted_rows(parsed_df).first()[1:] == (
        [-5.0, *[2.0] * 27],
        0.0,
        7.0,
        1,
    )


def test_reingesting_file_overwrites_its_accepted_and_quarantined_rows(spark, tmp_path):
    first_inbox = tmp_path / "first"
    second_inbox = tmp_path / "second"
    table_path = str(tmp_path / "table")
    first_inbox.mkdir()
    second_inbox.mkdir()
    special_name = "카드 a+b 100%.csv"
    (first_inbox / special_name).write_text(
        "\r\n".join([HEADER, make_csv_line(), make_csv_line(), "cut,off"]), newline=""
    )
    (first_inbox / "other.csv").write_text(
        "\n".join([HEADER, make_csv_line(amount="1"), ""])
    )
    loaded_df = ingest_folder(spark, str(first_inbox), table_path)
    assert collect_accepted_amounts(loaded_df) == [
        (1, "other.csv"),
        (9.5, special_name),
        (9.5, special_name),
    ]
    assert get_quarantined_lines(loaded_df).collect() == [
        (special_name, "cut,off", "field_count")
    ]
    assert loaded_df.count() == 6

    (second_inbox / special_name).write_text(
        "\n".join([HEADER, make_csv_line(amount="3")])
    )
    reloaded_df = ingest_folder(spark, str(second_inbox), table_path)
    assert collect_accepted_amounts(reloaded_df) == [
        (1, "other.csv"),
        (3, special_name),
    ]
    assert get_quarantined_lines(reloaded_df).count() == 0

    (second_inbox / special_name).write_text("")
    assert collect_accepted_amounts(
        ingest_folder(spark, str(second_inbox), table_path)
    ) == [(1, "other.csv")]


def test_watcher_processes_each_file_once_across_restarts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_and_count():
        return sorted(
            count_lines_by_status(
                watch_csv_folder(spark, str(inbox), str(tmp_path / "out"))
            ).collect()
        )

    assert ingest_and_count() == []
    (inbox / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line(), make_csv_line(label="2")])
    )
    assert ingest_and_count() == [("a.csv", "accepted", 1), ("a.csv", "bad_label", 1)]
    (inbox / "b.csv").write_text("\n".join([make_csv_line(), make_csv_line()]))
    assert (
        ingest_and_count()
        == ingest_and_count()
        == [
            ("a.csv", "accepted", 1),
            ("a.csv", "bad_label", 1),
            ("b.csv", "accepted", 2),
        ]
    )
