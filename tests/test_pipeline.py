import json
import math
import os
import subprocess
import sys
from pathlib import Path

import pytest

from featurekit.cli import discover_batch_jobs, main
from featurekit.models.boosting import Boosting
from featurekit.plans.features_sql import FEATURE_TABLE
from featurekit.plans.history_sql import POS_CASH_FEATURES
from featurekit.plans.scoring import score_with_saved_model
from featurekit.plans.tables import (
    ALL_TABLES,
    BUREAU,
    COLUMN_TYPES,
    RAW_APPLICATION_LINES,
    PAYMENTS,
    TEST,
    TRAIN,
)

SMALL_TUNING_GRID = [Boosting(max_depth=2, trees=2), Boosting(max_depth=3, trees=2)]


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == discover_batch_jobs().keys()
        >= {"missing_profile", "train_and_score"}
    )
    assert "load_cleaned" not in listed_jobs
