"""Stream history for handling late data, partitioned so that the cost of a load doesn't grow with the stream's age."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import aliased_columns
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

# Periods are bucketed modulo this value, so that outlier timestamps can't create unbounded partitions.
N_JOURNAL_PARTITIONS = 256


class Journal:
    """An append-only table partitioned by ``period``, an integer SQL expression over its columns."""

    def __init__(self, location: Location, period: str):
        self.table = Table(location, partition_by="shelf")
        self.shelf = aliased_columns(shelf=f"pmod({period}, {N_JOURNAL_PARTITIONS})")

    def append(self, df: DataFrame, load_id: int) -> Journal:
        """Append a load, unless it is already committed."""
        self.table.append(
            df.select("*", *self.shelf).hint("rebalance", "shelf"), load_id
        )
        return self

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that contain the periods in ``df``. They may also contain other periods."""
        partitions = [row.shelf for row in df.select(*self.shelf).distinct().collect()]
        return self.table.read(partitions=partitions).drop("shelf")
