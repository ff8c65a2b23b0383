"""The output directory where a job writes its results."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from folkscope.session import run_concurrently
from folkscope.sources import versions
from folkscope.sources.catalogue import ManifestCatalog
from folkscope.workspace import new_folder


@dataclass(frozen=True)
class Output:
    """Named datasets under ``folder``. A rerun replaces a dataset by publishing its next version."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Output":
        """Create an output at ``folder``, defaulting to a new directory in the shared workspace."""
        return cls(spark, folder or new_folder(spark, "output"))

    def path(self, name: str) -> str:
        """Return the directory that holds the versions of dataset ``name``."""
        return f"{self.folder}/{name}"

    def next_version(self, name: str) -> str:
        """Return the path for the dataset's next version."""
        return versions.next_version_path(self.spark, self.path(name))

    def read(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read the current version of a dataset or, if it has a catalog, the files in its current snapshot."""
        catalog = ManifestCatalog(self.spark, self.path(name))
        if (snapshot := catalog.current()).number:
            return catalog.read(snapshot.schema, snapshot.files)
        return self.spark.read.load(
            versions.current(self.spark, self.path(name)), file_format
        )

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` as a new version and return a DataFrame that reads it back."""
        version_path = self.next_version(name)
        versions.create_writer(df).save(version_path, file_format)
        return self.spark.read.load(version_path, file_format, df.schema)

    def write_all(
        self, datasets: dict[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write several datasets concurrently using :meth:`write`."""
        write_tasks = (
            partial(self.write, name, df, file_format) for name, df in datasets.items()
        )
        return dict(zip(datasets, run_concurrently(self.spark, *write_tasks)))
