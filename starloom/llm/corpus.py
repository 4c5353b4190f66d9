"""Normalise corpus input in one place, so that operators only see well-formed rows.

These rules apply to every operator in the package:

* Null text is treated as an empty string. Texts are never truncated.
* Every input row is a separate document, even if its id is null or duplicated. Documents are
  ordered by id, then by the SHA-256 of their text. Ties between fully identical rows are broken
  arbitrarily. A row with a null id never takes precedence over one with an id.
* Other columns may have any name and contain nulls. Filters pass them through unchanged.
* Empty input produces empty output.

Operators read their input more than once, so it must be deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.operators.ranking import rank_globally
from starloom.sources.scratch import stored_step

# Broadcast threshold for joining row numbers to texts. Above it, the texts are shuffled.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, such as documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by ``row``, a unique, non-null integer that preserves id order.

    Input columns are renamed by position in ``rows`` to avoid collisions with internal columns.
    """

    rows: DataFrame
    names: tuple[str, ...]
    id_name: str
    text_name: str
    renumbered: bool

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_name: str = "doc_id",
        text_name: str = "text",
        largest_wins: bool = False,
    ) -> Corpus:
        """Build a corpus by assigning row numbers to ``docs``.

        Unique integer ids are reused; any other ids require materializing a sorted copy. Null ids
        sort last, or first with ``largest_wins``, for operators that keep the largest id.
        """
        names = tuple(docs.columns)
        rows = docs.toDF(*map(_positional_name, range(len(names))))
        id_col = _positional_name(names.index(id_name))
        text_col = _positional_name(names.index(text_name))
        if _is_unique_integer_key(rows, id_col):
            numbered = rows.withColumn("row", col(id_col).cast("long"))
            return cls(numbered, names, id_name, text_name, renumbered=False)
        by_id = asc_nulls_first(id_col) if largest_wins else asc_nulls_last(id_col)
        return cls(
            _renumbered(rows, by_id, text_col),
            names,
            id_name,
            text_name,
            renumbered=True,
        )

    def column(self, name: str) -> Column:
        """Return an input column of ``rows``, aliased to its original name."""
        return col(_positional_name(self.names.index(name))).alias(name)

    @property
    def id(self) -> Column:
        """The id column of ``rows``."""
        return self.column(self.id_name)

    @property
    def text(self) -> Column:
        """The text column of ``rows``, aliased to ``text``, with nulls as empty strings."""
        return coalesce(self.column(self.text_name), lit("")).alias("text")

    @property
    def ids(self) -> DataFrame:
        """The ``row`` and id of each document."""
        return self.rows.select("row", self.id)

    @property
    def texts(self) -> DataFrame:
        """The ``row`` and ``text`` of each document."""
        return self.rows.select("row", self.text)

    def with_texts(self, materialized_df: DataFrame) -> DataFrame:
        """Add ``text`` to a materialized DataFrame by joining on ``row``."""
        row_keys = materialized_df.select("row")
        texts = self.texts
        if row_keys.count() <= BROADCAST_ROWS:
            texts = texts.join(broadcast(row_keys), "row", "left_semi")
        return join_by_row(texts, materialized_df)

    def with_ids(self, frame: DataFrame, column: str) -> DataFrame:
        """Replace the row numbers in ``column`` with the corresponding document ids."""
        if not self.renumbered:
            id_type = self.ids.schema[self.id_name].dataType
            return frame.withColumn(column, col(column).cast(id_type))
        joined = skew_join(frame, self.ids.toDF(column, "_id"), column, "left")
        return joined.withColumn(column, col("_id")).drop("_id")

    def without(self, materialized_df: DataFrame) -> DataFrame:
        """Return the input documents whose ``row`` is not in ``materialized_df``."""
        excluded_keys = broadcast_if_small(
            materialized_df.select("row"), BROADCAST_ROWS
        )
        return self.restored(self.rows.join(excluded_keys, "row", "left_anti"))

    def restored(self, rows: DataFrame, **overrides: Column) -> DataFrame:
        """Restore the input columns of a DataFrame derived from ``rows``, with ``overrides``."""
        columns = [
            overrides.get(name, col(_positional_name(i)))
            for i, name in enumerate(self.names)
        ]
        return rows.select(columns).toDF(*self.names)


def join_by_row(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts to operator results on ``row``, using a shuffle hash join to avoid a sort.

    Results grow with the corpus and compress very well, so their size on disk is not a safe basis
    for a broadcast. Each task builds a hash table from its own partition instead.
    """
    return texts.join(results.hint("shuffle_hash"), "row", how)


def _positional_name(position: int) -> str:
    return f"_{position}"


def _is_unique_integer_key(rows: DataFrame, key: str) -> bool:
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return False
    return rows.agg(count("*") == count_distinct(key)).first()[0]


@stored_step
def _renumbered(rows: DataFrame, by_id: Column, text: str) -> DataFrame:
    text_hash = sha2(coalesce(text, lit("")), 256)
    row_hash = xxhash64(struct(*rows.columns).cast("string"))
    ranked = rank_globally(rows, [by_id, text_hash, row_hash])
    return ranked.select(*rows.columns, col("position").alias("row"))
