"""Storage for rate documents with embedded polygons, using one collection per side and a configurable file format."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.sources.folders import Folder
from ridegauge.sources.inputs import GEOJSON_TYPE

# Mappings from side to collection name, and from column name to document key.
COLLECTIONS = {"request": "requestRate", "driver": "driverRate"}
DOCUMENT_KEYS = {
    "doc_id": "docId",
    "zone_name": "polygonName",
    "computed_at": "computeAt",
    "rate": "rate",
    "polygon": "polygon",
}

_SCHEMA = f"docId bigint, polygonName string, computeAt bigint, rate double, polygon {GEOJSON_TYPE}"


@dataclass(frozen=True)
class DocumentStore:
    """A document store with one subfolder per collection. `options` are passed to both Spark's reader and writer."""

    spark: SparkSession
    location: str
    file_format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)
    collections: Mapping[str, str] = field(default_factory=COLLECTIONS.copy)

    def has(self, side: str) -> bool:
        """Return whether the collection for `side` exists."""
        return self._folder(side).exists()

    def read(self) -> DataFrame:
        """Read all documents into the rate history schema. A malformed document fails the job."""
        options = {"mode": "FAILFAST", "lineSep": "\n", **self.options}
        doc_id, *other_cols = (
            F.col(key).alias(column) for column, key in DOCUMENT_KEYS.items()
        )

        def read_collection(side: str) -> DataFrame:
            documents = self.spark.read.load(
                self._folder(side).location, self.file_format, _SCHEMA, **options
            )
            return documents.select(doc_id, F.lit(side).alias("side"), *other_cols)

        return reduce(DataFrame.union, map(read_collection, self.collections))

    def write(self, documents: DataFrame, side: str) -> None:
        """Atomically write the documents for `side` as a new collection."""
        document_cols = [
            F.col(column).alias(key)
            for column, key in DOCUMENT_KEYS.items()
            if column in documents.columns
        ]
        staging_folder = Folder(self.spark, f"{self.location}/_staging/{uuid4().hex}")
        side_documents = documents.filter(F.col("side") == side).select(*document_cols)
        side_documents.write.save(
            staging_folder.location, self.file_format, **self.options
        )
        staging_folder.rename(self._folder(side))

    def _folder(self, side: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{self.collections[side]}")
