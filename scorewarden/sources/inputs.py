"""Read the input tables in a data directory and their commonly used subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.functions.expressions import all_of
from scorewarden.functions.payments import IS_SCORED, VALID_HISTORY, VALID_PAYMENT
from scorewarden.schema import TABLE_SCHEMAS
from scorewarden.sources.storage import Location


class InputReader:
    """Reader for ``<data_dir>/<table>.parquet``, which may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str, *conditions: str) -> DataFrame:
        """Read a table with its declared schema, keeping the rows that match all conditions."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).uri
        )
        return df.filter(all_of(conditions)) if conditions else df

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files, for schema validation."""
        return self.spark.read.parquet(self.location(name).uri)

    def provenance(self) -> dict:
        """The history's source as the folder's ``provenance.json`` names it; without that file, the table's name."""
        provenance_file = self.folder / "provenance.json"
        return {
            "source_name": (
                provenance_file.read_json().get("source_name")
                if provenance_file.exists()
                else "transactions"
            )
        }

    def history(self) -> DataFrame:
        """Return the valid rows of the labelled history, used as training data and as the drift reference."""
        return self.table("transactions", VALID_HISTORY)

    def payments(self, *conditions: str) -> DataFrame:
        """Return the valid delivered payments that match all conditions."""
        return self.table("batch_rows", *conditions, VALID_PAYMENT)

    def scores(self, *conditions: str) -> DataFrame:
        """Return the logged predictions that have a finite score and match all conditions."""
        return self.table("predictions", *conditions, IS_SCORED)
