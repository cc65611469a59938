"""The command-line runner and the prescribed output formats."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from citeweave.__main__ import JOBS, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_profile_is_one_csv_file_with_header(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    assert main(["run", "venue_topic_profile", "--tables", small_dir, "--out", out]) == 0
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.readline().strip() == "journal_id,topic_id,papers,score_sum,share"


def test_an_existing_output_folder_is_left_alone(spark, small_dir, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["run", "publisher_volumes", "--tables", small_dir, "--out", scratch_dir])
