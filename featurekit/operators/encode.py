"""Index categorical columns by frequency and one-hot encode them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.operators.ordering import with_row_numbers
from featurekit.operators.profile import count_categories
from featurekit.sources.parquet import write_parquet

INDEX_SUFFIX = "_string_indexed"
ONE_HOT_SUFFIX = "_onehot_encoded"

# Number of most frequent categories per column to inline in the query plan, avoiding a join.
MAX_INLINE_CATEGORIES = 256


def build_category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's k categories from 0 by descending frequency, breaking ties by code point.

    An extra row per column, with index k and a NULL value, represents missing and unseen values.
    """
    order_by = [F.isnull("value"), F.desc("row_count"), "value"]
    return with_row_numbers(
        count_categories(df, columns), ["column_name"], order_by
    ).select(
        "column_name",
        (F.col("position") - 1).cast("int").alias("category_index"),
        "value",
        "row_count",
    )


class CategoryEncoder:
    """A fitted encoder for any DataFrame with the same categorical columns.

    The dictionary remains a DataFrame, so cardinality is unbounded. Only each column's
    ``max_inline`` most frequent categories are collected; the rest are looked up with a join.
    """

    def __init__(
        self, dictionary: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES
    ) -> None:
        self.dictionary = dictionary
        self.sizes: dict[str, int] = {}
        self._commonest: dict[str, list[str]] = {}
        inline_df = dictionary.where(
            (F.col("category_index") < max_inline) | F.isnull("value")
        )
        entries = inline_df.select("column_name", "category_index", "value").collect()
        for name, index, value in sorted(entries):
            self._commonest.setdefault(name, [])
            if value is None:
                self.sizes[name] = index
            else:
                self._commonest[name].append(value)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Fit an encoder on the given categorical columns."""
        return cls(build_category_dictionary(df, columns))

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_string_indexed``: the frequency rank, or k for missing or unseen values."""
        index_exprs = {}
        for name in self._columns_of(df):
            top_values = F.lit(self._commonest[name]).cast("array<string>")
            index = (
                F.nullif(F.array_position(top_values, F.col(name)), F.lit(0)).cast(
                    "int"
                )
                - 1
            )
            if self.sizes[name] > len(self._commonest[name]):
                df = self._index_rare(df.withColumn(f"_{name}_index", index), name)
                index = F.col(f"_{name}_index")
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.sizes[name] + 1}
            }
            index = F.coalesce(index, F.lit(self.sizes[name]))
            index_exprs[f"_{name}_index"] = index.alias(
                name + INDEX_SUFFIX, metadata=metadata
            )
        return df.select("*", *index_exprs.values()).drop(*index_exprs)

    def one_hot(self, indexed_df: DataFrame) -> DataFrame:
        """Add ``<column>_onehot_encoded``: a sparse vector of size k, all zeros for index k."""
        columns = self._columns_of(indexed_df)
        non_empty_cols = [name for name in columns if self.sizes[name]]
        encoded_df = indexed_df
        if non_empty_cols:
            encoder = OneHotEncoder(
                inputCols=[name + INDEX_SUFFIX for name in non_empty_cols],
                outputCols=[name + ONE_HOT_SUFFIX for name in non_empty_cols],
            )
            encoded_df = encoder.fit(indexed_df).transform(indexed_df)
        # MLlib rejects columns with no categories, so encode those as empty vectors.
        empty_vector = array_to_vector(F.array().cast("array<double>"))
        one_hot_cols = (
            (
                name + ONE_HOT_SUFFIX
                if name in non_empty_cols
                else empty_vector.alias(
                    name + ONE_HOT_SUFFIX, metadata={"ml_attr": {"num_attrs": 0}}
                )
            )
            for name in columns
        )
        return encoded_df.select(*indexed_df.columns, *one_hot_cols)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace categorical columns with one-hot vectors, appended after the other columns."""
        columns = self._columns_of(df)
        index_cols = (name + INDEX_SUFFIX for name in columns)
        return self.one_hot(self.index(df)).drop(*columns, *index_cols)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the dictionary as a Parquet dataset."""
        write_parquet(self.dictionary, path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        """Load an encoder written by ``save``."""
        return cls(spark.read.parquet(path))

    def _columns_of(self, df: DataFrame) -> list[str]:
        missing_cols = sorted(self.sizes.keys() - set(df.columns))
        if missing_cols:
            raise ValueError(
                f"The table lacks text columns that were learned: {missing_cols}"
            )
        return [name for name in df.columns if name in self.sizes]

    def _index_rare(self, df: DataFrame, name: str) -> DataFrame:
        """Join the dictionary to fill in the indices of categories that were not inlined.

        Rows with an inlined or missing value need no match. They would skew the join into a few
        partitions, so they get salted join keys that match nothing.
        """
        index_col = f"_{name}_index"
        join_key = F.when(F.isnull(index_col), null_if_missing(df, name))
        salt = F.when(join_key.isNull(), F.spark_partition_id() + 1).otherwise(0)
        lookup_df = self.dictionary.where(
            (F.col("column_name") == name)
            & (F.col("category_index") >= len(self._commonest[name]))
        ).selectExpr(
            "value AS _value", "0 AS _scatter", "category_index AS _rare_index"
        )
        return (
            df.withColumns({"_value": join_key, "_scatter": salt})
            .join(lookup_df, ["_value", "_scatter"], "left")
            .withColumn(index_col, F.coalesce(index_col, "_rare_index"))
            .select(df.columns)
        )


def vector_sizes(df: DataFrame) -> dict[str, int]:
    """Return the size of each vector column from its ML attribute metadata."""
    sizes = {
        name: df.schema[name].metadata.get("ml_attr", {}).get("num_attrs")
        for name in _vector_columns(df)
    }
    unsized_cols = [name for name, size in sizes.items() if size is None]
    if unsized_cols:
        raise ValueError(
            f"Declare the size of these vector columns with VectorSizeHint: {unsized_cols}"
        )
    return sizes


def vectors_as_arrays(df: DataFrame) -> DataFrame:
    """Convert ML vectors to plain arrays so that tools other than Spark can read them."""
    return df.withColumns(
        {name: vector_to_array(F.col(name)) for name in _vector_columns(df)}
    )


def _vector_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, VectorUDT)]
