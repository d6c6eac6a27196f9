import inspect

import pytest

from tallymill.cli import build_parser, main
from tallymill.streaming.counts import WordCounts
from tests.support import rows, write_text_file, read_output_lines

COMMANDS = [
    "url-counts --log-path a --output o",
    "merge-url-counts --log-path a --store-path o",
    "word-count --text-path a --output o",
    "order-revenue --orders-path a --line-items-path b --output o"
    " --status F --shipped-after 1996-01-01 --shipped-through 1996-12-31",
    "shipping-priority --customers-path a --orders-path b --line-items-path c --output o"
    " --segment X --day 1995-01-01",
    "returned-item-revenue --customers-path a --orders-path b --line-items-path c --nations-path d"
    " --output o --ordered-after 1995-01-01",
    "weblog-analysis --documents-path a --ranks-path b --visits-path c --output o"
    " --keywords x y --rank-above 1 --year 2000 --escaped",
    "mine-baskets --data-path a --output o --threshold 0.1 --max-size 2",
    "triangles --edges-path a --output o --delimiter ;",
    "page-sequences --log-path a --output o --support 0.1",
    "lapsed-customers --customers-path a --orders-path b --output o --year 1996",
    "late-suppliers --orders-path a --line-items-path b --output o",
    "visitor-retention --visits-path a --output o",
    "import-lines --text-path a --output o",
    "report web.top_visitors --data-dir a --output o",
    "stream sessions --inbox a --path o --every often",
]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_cli_options_match_job_parameters(command):
    options = vars(build_parser().parse_args(command.split()))
    parameters = inspect.signature(options.pop("function")).parameters
    if "preview" in parameters:
        options["preview"] = (
            build_parser()
            .parse_args(command.replace("--output o", "--preview 5").split())
            .preview
        )
    assert {"spark", *options} == set(parameters)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "url-counts --output o",
        "triangles --edges-path a",
        COMMANDS[3].replace("12-31", "02-30"),
    ],
)
def test_rejects_missing_options_and_invalid_dates(command):
    with pytest.raises(SystemExit):
        main(command.split())


def test_runs_job_and_rejects_existing_output(spark, tmp_path):
    command = [
        "word-count",
        "--text-path",
        write_text_file(tmp_path / "text", "a A"),
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    with pytest.raises(SystemExit, match="already exists"):
        main(command)
    assert read_output_lines(tmp_path / "out") == ["2,a"]


def test_report_runs_on_imported_text(spark, tmp_path, capsys):
    text_path = write_text_file(tmp_path / "text", "aa", "a")
    main(
        [
            "import-lines",
            "--text-path",
            text_path,
            "--output",
            f"{tmp_path}/text_lines.parquet",
        ]
    )
    main(
        [
            "report",
            "text.character_profile",
            "--data-dir",
            str(tmp_path),
            "--preview",
            "5",
        ]
    )
    assert capsys.readouterr().out == "(97, 3, 2)\n"


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "The ten most similar items of every item." in capsys.readouterr().out


def test_stream_command_processes_available_files(spark, tmp_path):
    write_text_file(tmp_path / "inbox/1", "a A")
    main(
        [
            "stream",
            "word-counts",
            "--inbox",
            f"{tmp_path}/inbox",
            "--path",
            f"{tmp_path}/job",
        ]
    )
    assert rows(WordCounts(spark, f"{tmp_path}/job").result()) == [("a", 2, 1)]
