import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from featurekit.models.vectorizer import Vectorizer
from featurekit.operators.encode import (
    CategoryEncoder,
    build_category_dictionary,
    vectors_as_arrays,
)
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal

SCHEMA = "id int, kind string, blank string, count int, nothing double"

# "z" is the most frequent; the others tie. Sorting by UTF-16 code units would swap the last two.
RANKED_CATEGORIES = ["z", "a", "\uff21", "\U0001f600"]


@pytest.fixture
def train(spark):
    kinds = ["z", *reversed(RANKED_CATEGORIES), None, None, None, ""]
    rows = [
        (i, kind, "", i % 2 if i < 2 else None, math.nan)
        for i, kind in enumerate(kinds)
    ]
    return create_literal_df(spark, rows, SCHEMA)


@pytest.fixture
def test(spark):
    kinds = [*RANKED_CATEGORIES, "unseen", "", None]
    rows = [(i, kind, "new", None, None) for i, kind in enumerate(kinds)]
    return create_literal_df(spark, rows, SCHEMA)


def one_hot(index):
    return [float(i == index) for i in range(len(RANKED_CATEGORIES))]


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("inline", [256, 2, 0])
def test_inline_and_join_lookups_produce_same_encoding(train, test, inline):
    encoder = CategoryEncoder(
        build_category_dictionary(train, ["kind", "blank"]), inline
    )
    encoded_df = vectors_as_arrays(encoder.one_hot(encoder.index(test)))
    assert encoded_df.columns[:5] == test.columns
    assert_rows_equal(
        encoded_df.drop(*test.columns[1:]),
        [(i, min(i, 4), 0, one_hot(i), []) for i in range(7)],
    )


def test_transform_raises_when_fitted_column_is_missing(train):
    with pytest.raises(ValueError, match="kind"):
        CategoryEncoder.fit(train, ["kind"]).transform(train.drop("kind"))


def test_saved_vectorizer_preserves_fill_values_categories_and_order(
    spark, train, test, tmp_path
):
    Vectorizer.fit(train, exclude=["id"]).save(spark, str(tmp_path))
    loaded = Vectorizer.load(spark, str(tmp_path))
    assert loaded.layout.entries == {
        "count": range(1),
        "nothing": range(1, 2),
        "kind": range(2, 6),
    }
    assert list(map(loaded.layout.column_of, range(6))) == [
        "count",
        "nothing",
        *["kind"] * 4,
    ]
    reordered_df = test.select(*reversed(test.columns))
    assert_rows_equal(
        vectors_as_arrays(loaded.transform(reordered_df)),
        [(i, [0.5, 0.0, *one_hot(i)]) for i in range(7)],
    )


def test_pre_encoded_input_produces_same_vectors(train):
    encoded_df = CategoryEncoder.fit(train, ["kind", "blank"]).transform(train)
    direct_df, staged_df = (
        Vectorizer.fit(df, ["id"]).transform(df) for df in (train, encoded_df)
    )
    assert_rows_equal(
        vectors_as_arrays(staged_df), vectors_as_arrays(direct_df).collect()
    )


def test_vectorizer_rejects_vector_column_of_unknown_size(train):
    with pytest.raises(ValueError, match="embedding"):
        Vectorizer.fit(
            train.select(array_to_vector(F.array("nothing")).alias("embedding"))
        )
