"""Tests for the command-line interface. All lyrics are synthetic."""

import pytest

from tests import brute_force
from versekin import cli

CSV = """artist,song,link,text
Ann,Rain - Live,/1,"rain on the river
rain in my heart"
Bob,Drizzle,/2,rain on the river
Cy,Desert,/3,sun and sand
Dee,None,/4,dropped for want of a title
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def invoke_cli(*args):
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return invoke_cli


def test_listed_job_runs_with_parameters(run, awkward_dir, tmp_path):
    assert "sample_item_list" in run("jobs")[1]
    assert (
        run("run", "sample_item_list", awkward_dir, "size=4", "--output-dir", tmp_path)[
            0
        ]
        == 0
    )
    assert len(brute_force.read(tmp_path, "result")) == 4
