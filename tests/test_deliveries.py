import pytest
from featurekit.plans.card_rollup import CardRollupStore
from featurekit.plans.history import build_card_features
from featurekit.plans.tables import CARDS, RAW_APPLICATION_LINES, TEST, load_table
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


def test_card_rollup_merge_tracks_outcomes_and_rejects_schema_mismatch(spark, tmp_path):
    store = CardRollupStore(spark, str(tmp_path))
    schema = "sk_id_curr int, fee int"
    store.start(create_literal_df(spark, [(1, 1), (2, None)], schema))
    store.merge(create_literal_df(spark, [(2, 4), (3, 5)], schema), "first")
    store.merge(create_literal_df(spark, [(3, 7)], schema), "second")
    assert_rows_equal(
        store.features().select("sk_id_curr", "outcome", "row_count", "card_fee_var"),
        [(1, "kept", 1, None), (2, "updated", 2, None), (3, "inserted", 2, 2.0)],
    )
    with pytest.raises(ValueError, match="columns"):
        store.merge(
            create_literal_df(spark, [(3, 7)], "sk_id_curr int, charge int"), "third"
        )
