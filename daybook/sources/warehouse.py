"""Reader for the warehouse, where each table is a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.files import Folder
from daybook.sources.schemas import TABLE_SCHEMAS

_SUFFIX = ".parquet"


class Warehouse:
    """Provides batch and streaming reads of the tables in a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def table_names(self) -> list[str]:
        """List the tables in the warehouse directory."""
        entries = self._folder.names()
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, listing its files once so that every use in a job sees the same snapshot.

        The schema is inferred from the files, so a missing column fails the metric that needs
        it instead of reading as null.
        """
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                self._folder.child(name + _SUFFIX)
            )
        return self._opened[name]

    def lookup(self, list_name: str, code_alias: str = "code") -> DataFrame:
        """Return a lookup list's code (renamed to ``code_alias``), caption and sort order."""
        lookup_df = self.read("lookups").filter(F.col("list_name") == list_name)
        return lookup_df.select(
            F.col("code").alias(code_alias), "caption", "sort_order"
        )

    def codes(self, list_name: str) -> list[str]:
        """Collect a lookup list's codes for use in a filter that Spark can push down to a scan."""
        return sorted(
            row.code for row in self.lookup(list_name).select("code").collect()
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream using its declared schema."""
        entry = name + _SUFFIX
        if not self._folder.exists(entry):
            raise FileNotFoundError(self._folder.child(entry))
        # The file source requires a directory or glob, so match a single file with a glob.
        path = self._folder.child(
            entry if self._folder.is_folder(entry) else f"{{{entry}}}"
        )
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path).select(*schema.names)
