"""Atomic publishing of multiple Parquet tables.

Parquet overwrites are not atomic, either within a table or across tables. Jobs therefore
write each release to a new directory and create a commit marker last::

    target/00000002-full-9f1c07aa52d3e6b4/fact_observation/...
    target/00000002-full-9f1c07aa52d3e6b4/dim_country/...
    target/00000002-full-9f1c07aa52d3e6b4/_COMPLETE

Readers see only committed releases, so a failed or cancelled job has no visible effect.
A ``full`` release replaces earlier releases, and a ``part`` appends to them. Publishing never
deletes earlier releases, since queries may still read them. A target supports one writer at a time.
"""

import re
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indicator_mart.sources import filesystem

LIVE = "live"
REPLACED = "replaced"
FAILED = "failed"

_COMMIT_MARKER = "_COMPLETE"
_RELEASE_FOLDER_PATTERN = re.compile(
    r"/\d{8,}-(?:(?P<kind>full|part)-)?[0-9a-f]{8,16}$"
)


class ReleaseNotFoundError(LookupError):
    """Raised when a target has no matching committed release."""


@dataclass(frozen=True)
class Release:
    """A versioned set of tables."""

    spark: SparkSession
    folder: str
    number: int

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.parquet(
            self.location(table_name), partitionBy=list(partition_by) or None
        )

    def write_sparse(self, table_name: str, df: DataFrame) -> None:
        """Write a heavily filtered DataFrame, rebalancing it first to avoid small files."""
        self.write(table_name, df.hint("rebalance"))

    def read(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        return read_parquet(self.spark, self.location(table_name), schema)


@dataclass(frozen=True)
class Target:
    """An output directory containing releases."""

    spark: SparkSession
    folder: str

    def releases(self) -> list[Release]:
        """Return committed releases, oldest first, deduplicated by release number."""
        return self._find("[0-9]*")

    def current(self) -> Release:
        """Return the latest committed release."""
        return self._required(self.releases())[-1]

    def numbered(self, number: int) -> Release:
        return self._required(self._find(f"{number:08d}"))[0]

    def read_appended(
        self, table_name: str, numbers: Container[int] | None = None
    ) -> DataFrame:
        """Read an append-only table from all releases, or only the given release numbers."""
        selected = [
            release
            for release in self.releases()
            if numbers is None or release.number in numbers
        ]
        return self.spark.read.parquet(
            *(release.location(table_name) for release in self._required(selected))
        )

    @contextmanager
    def new_release(
        self, number: int | None = None, appends: bool = False
    ) -> Iterator[Release]:
        """Create a release and commit it if the context exits without an exception."""
        if number is None:
            number = max((release.number for release in self.releases()), default=0) + 1
        prefix = f"{number:08d}-{'part' if appends else 'full'}"
        folder = filesystem.create_folder(self.spark, self.folder, prefix)
        release = Release(self.spark, folder, number)
        yield release
        filesystem.create_marker(self.spark, release.location(_COMMIT_MARKER))

    def publish(
        self, table_name: str, df: DataFrame, number: int | None = None
    ) -> DataFrame:
        """Publish a single-table release and read the table back."""
        with self.new_release(number) as release:
            release.write(table_name, df)
        return release.read(table_name, df.schema)

    def states(self) -> dict[str, str]:
        """Map each release directory, committed or not, to its state: live, replaced or failed."""
        folders = filesystem.glob_paths(self.spark, f"{self.folder}/[0-9]*-*")
        folder_matches = {
            folder: match
            for folder in folders
            if (match := _RELEASE_FOLDER_PATTERN.search(folder))
        }
        markers = set(
            filesystem.glob_paths(
                self.spark, f"{self.folder}/[0-9]*-*/{_COMMIT_MARKER}"
            )
        )
        states, is_replaced = {}, False
        for folder, match in reversed(folder_matches.items()):
            if f"{folder}/{_COMMIT_MARKER}" in markers:
                states[folder] = REPLACED if is_replaced else LIVE
                is_replaced |= match["kind"] == "full"
            else:
                states[folder] = FAILED
        return dict(sorted(states.items()))

    def expire(self) -> list[str]:
        """Delete this process's replaced and failed releases. Do not run alongside another writer.

        Returns the expired release directories left by other runs. These are also safe to delete,
        but the library only deletes directories created by the current process.
        """
        expired_folders = [
            folder for folder, state in self.states().items() if state != LIVE
        ]
        return [
            folder
            for folder in expired_folders
            if not filesystem.remove_folder_if_owned(self.spark, folder)
        ]

    def _find(self, number_glob: str) -> list[Release]:
        by_number = {}
        for marker in filesystem.glob_paths(
            self.spark, f"{self.folder}/{number_glob}-*/{_COMMIT_MARKER}"
        ):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number = int(folder.rpartition("/")[2].partition("-")[0])
            by_number[number] = Release(self.spark, folder, number)
        return [by_number[number] for number in sorted(by_number)]

    def _required(self, releases: list[Release]) -> list[Release]:
        if not releases:
            raise ReleaseNotFoundError(f"no complete release in {self.folder}")
        return releases


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | None
) -> DataFrame:
    """Read Parquet, preserving the schema's column order even for partitioned data."""
    if schema is None:
        return spark.read.parquet(location)
    return spark.read.schema(schema).parquet(location).to(schema.toNullable())
