"""Bucketed storage of community memberships, so that any two communities can be compared without a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators import overlap
from folkscope.operators.overlap import BucketedOverlaps
from folkscope.operators.skew import compute_key_loads
from folkscope.session import get_fixed_partition_count
from folkscope.sources import versions
from folkscope.workspace import qualify_path, write_file


@dataclass(frozen=True)
class MemberStore:
    """A versioned, bucketed table of memberships, stored alongside the size of each community.

    Rows are bucketed by person. This co-locates each person's memberships so overlaps can be computed within a
    bucket, and avoids skew by spreading very large communities evenly across all buckets.
    """

    spark: SparkSession
    path: str

    def write(self, member_pages_df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the store with the members in the given pages. Defaults to one bucket per shuffle partition."""
        buckets = buckets or get_fixed_partition_count(self.spark)
        version_path = qualify_path(
            self.spark, versions.next_version_path(self.spark, self.path, str(buckets))
        )
        memberships_df = overlap.memberships_with_profiles(member_pages_df).repartition(
            buckets, "id"
        )
        writer = memberships_df.write.bucketBy(buckets, "id").sortBy("group_id", "id")
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{version_path}/members")
            compute_key_loads(self.spark.table(table_name), ["group_id"]).write.parquet(
                f"{version_path}/sizes"
            )
        write_file(self.spark, f"{version_path}/_SUCCESS", b"")

    def sizes(self) -> DataFrame:
        """Return each ``group_id`` with its distinct member count as ``load``."""
        return self.spark.read.schema("group_id string, load bigint").parquet(
            f"{self._version()}/sizes"
        )

    def memberships(self) -> DataFrame:
        """Read the stored rows of :func:`folkscope.operators.overlap.memberships_with_profiles` as a bucketed table."""
        version_path = self._version()
        storage_clause = f"USING parquet CLUSTERED BY (id) INTO {int(*versions.parse_version_labels(version_path))} BUCKETS"
        location = f"{version_path}/members".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({overlap.MEMBERSHIP_SCHEMA}) {storage_clause} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def overlaps(self, requests_df: DataFrame) -> BucketedOverlaps:
        """Return the overlaps for the community pairs in ``requests_df``."""
        return BucketedOverlaps(requests_df, self.memberships(), self.sizes())

    def _version(self) -> str:
        if not (
            committed_versions := versions.list_committed_versions(
                self.spark, self.path
            )
        ):
            raise FileNotFoundError(f"No members are stored in {self.path}")
        return committed_versions[-1]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping an external table keeps its files."""
        table_name = f"folkscope_members_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
