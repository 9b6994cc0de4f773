"""The command line: what it refuses before any work, and what it writes and prints."""

import os

import pytest
from linkrank import __main__ as command


@pytest.fixture()
def graph(tmp_dir):
    with open(f"{tmp_dir}/graph.txt", "w") as file:
        file.write("\na b c\nb\tc\nc a\n")
    return f"{tmp_dir}/graph.txt"


def test_bad_arguments_end_the_command(spark, graph, tmp_dir, capsys):
    for arguments in ([graph, tmp_dir], [graph, tmp_dir, "1.5"], [graph, tmp_dir, "nan"], [graph, tmp_dir, "x"]):
        with pytest.raises(SystemExit) as stopped:
            command.main(arguments)
        assert stopped.value.code == 2
    assert command.main([f"{tmp_dir}/missing", f"{tmp_dir}/out", "0.5"]) == 1
    assert "missing" in capsys.readouterr().err
