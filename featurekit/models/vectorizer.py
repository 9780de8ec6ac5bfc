"""Assemble numeric, categorical and vector columns into one feature vector per row."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.encode import ONE_HOT_SUFFIX, CategoryEncoder, vector_sizes
from featurekit.operators.impute import FillValues
from featurekit.sources.files import read_json, write_json

FEATURES_COLUMN = "features"


class VectorLayout:
    """Mapping from columns to feature vector indices, omitting zero-width columns.

    ``entries`` stores ranges, so memory use does not grow with the number of categories.
    """

    def __init__(self, widths: Mapping[str, int]) -> None:
        self.columns = [name for name, width in widths.items() if width]
        self._ends = list(accumulate(widths[name] for name in self.columns))
        self.entries = dict(zip(self.columns, map(range, [0, *self._ends], self._ends)))

    def column_of(self, index: int) -> str:
        """Return the source column for a vector index."""
        return self.columns[bisect_right(self._ends, index)]

    def entries_of(self, columns: Collection[str]) -> list[int]:
        """Return the vector indices of the given columns in ascending order."""
        return [
            index
            for name, span in self.entries.items()
            if name in columns
            for index in span
        ]


@dataclass(frozen=True)
class Vectorizer:
    """Fitted preprocessing that builds consistent feature vectors for training and scoring.

    ``widths`` maps each feature column to its number of entries, in vector order: numeric columns,
    then existing vector columns, then a one-hot block per categorical column.

    Unless ``exact`` is set, numeric values are rounded to single precision. The last digits of a
    sum depend on partitioning, and a tree that split on them would not score reproducibly.
    """

    widths: dict[str, int]
    fill_values: FillValues
    categories: CategoryEncoder | None
    exact: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, exclude: Collection[str] = (), exact: bool = False
    ) -> Vectorizer:
        """Fit the vectorizer on all columns except ``exclude``.

        Missing numeric values are imputed with the column mean, or 0 if there is none. Booleans
        are cast to 1 and 0. Any other type that is not numeric, string or vector raises ValueError.
        """
        boolean_cols = [name for name, type_name in df.dtypes if type_name == "boolean"]
        df = _as_doubles(df.drop(*exclude), boolean_cols)
        roles = infer_column_roles(df)
        vector_widths = vector_sizes(df)
        if unsupported := [
            f"{n} ({t})"
            for n, t in df.dtypes
            if n in roles.excluded - vector_widths.keys()
        ]:
            raise ValueError(
                f"Convert or exclude these columns: {', '.join(unsupported)}"
            )
        encoder = (
            CategoryEncoder.fit(df, roles.categorical) if roles.categorical else None
        )
        widths = dict.fromkeys(roles.numerical, 1) | vector_widths
        widths |= {name: encoder.sizes[name] for name in roles.categorical}
        return cls(widths, _mean_fill_values(df, roles.numerical), encoder, exact)

    @property
    def layout(self) -> VectorLayout:
        """The mapping from columns to feature vector indices."""
        return VectorLayout(self.widths)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``features``. Rows with missing values are kept."""
        prepared_df = self.fill_values.transform(
            _as_doubles(df, self.fill_values.values)
        )
        if not self.exact:
            prepared_df = prepared_df.withColumns(
                {n: _round_to_float32(n) for n in self.fill_values.values}
            )
        category_sizes = self.categories.sizes if self.categories else {}
        if self.categories:
            prepared_df = self.categories.transform(prepared_df)
        input_cols = [
            name + ONE_HOT_SUFFIX if name in category_sizes else name
            for name, width in self.widths.items()
            if width
        ]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COLUMN
        ).transform(prepared_df)
        return assembled_df.select(
            *(name for name in df.columns if name not in self.widths), FEATURES_COLUMN
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the feature order, fill values and categories, overwriting existing files."""
        metadata = {
            "widths": self.widths,
            "has_categories": self.categories is not None,
        }
        write_json(
            spark, f"{folder}/feature_order.json", metadata | {"exact": self.exact}
        )
        self.fill_values.save(spark, f"{folder}/fill_values.json")
        if self.categories:
            self.categories.save(f"{folder}/categories.parquet", overwrite=True)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vectorizer:
        """Load a vectorizer written by ``save``."""
        metadata = read_json(spark, f"{folder}/feature_order.json")
        dictionary_path = f"{folder}/categories.parquet"
        return cls(
            metadata["widths"],
            FillValues.load(spark, f"{folder}/fill_values.json"),
            (
                CategoryEncoder.load(spark, dictionary_path)
                if metadata["has_categories"]
                else None
            ),
            metadata["exact"],
        )


def _mean_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    if not columns:
        return FillValues({})
    means = df.agg(*(F.avg(null_if_missing(df, name)) for name in columns)).collect()[0]
    return FillValues({name: mean or 0.0 for name, mean in zip(columns, means)})


def _as_doubles(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast to double so that integer and boolean columns can be imputed with a fractional mean."""
    cols_to_cast = [
        name
        for name, type_name in df.dtypes
        if name in columns and type_name != "double"
    ]
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in cols_to_cast})


def _round_to_float32(name: str) -> Column:
    """Round to float32 where in range. Tiny values, like rounding noise in a variance, become 0."""
    magnitude, value = f"abs(`{name}`)", f"`{name}`"
    return F.expr(
        f"if({magnitude} < 1e-9, 0, if({magnitude} < 1e38, double(float({value})), {value}))"
    )
