"""Star schema dimension tables with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    try_add,
    when,
)

from tallyhouse.operators.changes import latest_per_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import KeyedTable

NULL_ID_KEY = 0


class ReferentialIntegrityError(ValueError):
    """A fact's foreign key does not match exactly one dimension row."""


class Dimension:
    """The table ``dim_<name>``: ``<name>_id``, ``<name>_key``, ``<name>_known`` and attributes.

    ``like`` provides the schema of the id and attributes. The latest record per id by ``order`` is
    kept. An id that appears in facts before its dimension record arrives becomes an inferred member:
    it gets a surrogate key, with ``<name>_known`` set to false.
    """

    def __init__(
        self, folder: str, name: str, like: DataFrame, order: Sequence[str] = ()
    ):
        self.id = f"{name}_id"
        self.key = f"{name}_key"
        self.known = f"{name}_known"
        system_cols = {self.key: lit(NULL_ID_KEY).cast("bigint"), self.known: lit(True)}
        schema = like.withColumns(system_cols).schema
        order_cols = [self.known, *order]
        path = f"{folder}/dim_{name}"
        self.table = KeyedTable(like.sparkSession, path, schema, [self.id], order_cols)

    def update(self, updates: DataFrame, facts: DataFrame, load_id: str) -> None:
        """Upsert ``updates`` and inferred members for ids in ``facts``, assigning keys to new ids."""
        incoming = updates.withColumn(self.known, lit(True)).unionByName(
            facts.select(self.id, lit(False).alias(self.known)),
            allowMissingColumns=True,
        )
        existing = self.table.read()
        max_key = existing.agg(coalesce(F.max(self.key), lit(NULL_ID_KEY))).first()[0]
        new_key = try_add(lit(max_key + 1), monotonically_increasing_id())
        surrogate_key = when(isnull(self.id), NULL_ID_KEY).otherwise(
            coalesce(self.key, new_key)
        )
        members = latest_per_key(incoming, [self.id], self.table.order)
        joined = members.join(existing.select(self.id, self.key), self.id, "left")
        self.table.upsert(joined.withColumn(self.key, surrogate_key), load_id)

    def with_keys(self, facts: DataFrame, fact_id_cols: Sequence[str]) -> DataFrame:
        """Replace the natural key in ``facts`` with the dimension's surrogate key."""
        key_lookup = self.table.read().select(self.id, self.key)
        joined = lookup_join(facts, key_lookup, [self.id], "left", fact_id_cols)
        surrogate_key = when(isnull(self.id), NULL_ID_KEY).otherwise(col(self.key))
        return joined.withColumn(self.key, surrogate_key).drop(self.id)

    def verify(self, facts: DataFrame) -> None:
        """Raise :class:`ReferentialIntegrityError` unless each foreign key matches exactly one row."""
        unique_keys = (
            self.table.read().groupBy(self.key).count().where(col("count") == 1)
        )
        if (
            violation := facts.select(self.key)
            .distinct()
            .join(unique_keys, self.key, "left_anti")
            .head()
        ):
            raise ReferentialIntegrityError(
                f"{self.key} {violation[0]} does not find exactly one member"
            )

    def describe(self, facts: DataFrame, fact_id_cols: Sequence[str]) -> DataFrame:
        """Enrich ``facts`` with the dimension's columns by joining on the surrogate key."""
        return lookup_join(facts, self.table.read(), [self.key], row_id=fact_id_cols)
