import json

import pytest

from featurekit.plans.cleaning import clean_file, read_cleaned
from featurekit.plans.tables import ALL_TABLES, BUREAU, BUREAU_MONTHS, CARDS, TRAIN
from tests.compare import assert_rows_equal


def test_clean_file_reports_cell_counts_and_cleans_undeclared_columns(spark, tmp_path):
    (tmp_path / f"{TRAIN}.csv").write_text(
        "SK_ID_CURR,TARGET,FLOORS_AVG,CNT_PETS,HOBBY,OWN_CAR_AGE\n"
        "1,0,,1,chess,\n"
        "2,,0.5,2,,NaN\n"
        '3,1,,,"",\n'
    )
    report = clean_file(spark, str(tmp_path), f"{tmp_path}/out", TRAIN)
    assert report == (TRAIN, 3, 6, 5, 1, 2, 4)
    assert_rows_equal(
        read_cleaned(spark, f"{tmp_path}/out", TRAIN),
        [
            (1, 1, "chess", None, 0),
            (2, 2, "chess", None, None),
            (3, 1, "chess", None, 1),
        ],
    )
    metadata = json.loads((tmp_path / "out" / f"{TRAIN}.json").read_text())
    assert list(metadata["missing_values"].values()) == [0, 1, 2, 3, 1]
