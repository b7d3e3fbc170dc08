"""A versioned Parquet table with atomic commits, which stays readable during updates."""

import json
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from casetally.sources import files
from casetally.sources.parquet import overwrite_table, overwrite_table_unsorted

# This many appended partitions of one generation are compacted into one of the next generation.
_PARTS_PER_GENERATION = 8


class VersionedTable:
    """A table whose partitions are stored as ``<root>/version=<number>/part=<name>``.

    An update writes only the changed partitions, under a higher version. It then commits by
    publishing ``<root>/manifests/<number>.json``, which lists the current path of every partition.
    An interrupted update therefore leaves the table unchanged, replaying a committed update is a
    no-op, and readers open just one small manifest. Partition names consist of letters, digits,
    ``-`` and ``_``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._manifest()["version"]

    def parts(self) -> list[str]:
        """Return the sorted partition names."""
        return sorted(self._manifest()["parts"])

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        part_paths = self._manifest()["parts"]
        selected_parts = (
            part_paths.keys() if parts is None else part_paths.keys() & set(parts)
        )
        if not selected_parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.root}/{part_paths[part]}" for part in sorted(selected_parts)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite a single-partition table with ``df``."""
        self.replace_parts(version, df, lit("all"), ["all"])

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df`` as a new partition, periodically compacting earlier ones into it."""
        name, parts_to_compact = self.next_addition(version)
        df = df.unionByName(self.read(parts_to_compact)) if parts_to_compact else df
        self.replace_parts(version, df, lit(name), parts_to_compact)

    def next_addition(self, version: int) -> tuple[str, list[str]]:
        """Return the partition name for an append, and the earlier appends to compact into it.

        Both the partition count and write amplification are logarithmic in the number of appends.
        """
        parts, parts_to_compact = self.parts(), []
        for generation in count():
            generation_parts = [
                part for part in parts if part.startswith(f"added-{generation}-")
            ]
            if len(generation_parts) + 1 < _PARTS_PER_GENERATION:
                return f"added-{generation}-{version}", parts_to_compact
            parts_to_compact += generation_parts

    def replace_parts(
        self,
        version: int,
        df: DataFrame,
        part_expr: Column,
        parts: Collection[str] = (),
        *,
        filled: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``parts``.

        If the rows belong to a few known partitions, list them all in ``filled`` to avoid a sort.
        """
        manifest = self._manifest()
        version_dir = f"version={version}"
        if version <= manifest["version"]:
            return
        df = df.withColumn("part", part_expr)
        if filled is None:
            overwrite_table(df, f"{self.root}/{version_dir}", "part")
        else:
            overwrite_table_unsorted(df, f"{self.root}/{version_dir}", "part", filled)
        part_paths = {
            part: path for part, path in manifest["parts"].items() if part not in parts
        }
        for path in files.find(self.spark, self.root, f"{version_dir}/part=*"):
            part_paths[path.split("/part=")[1]] = path
        manifest_json = json.dumps({"version": version, "parts": part_paths})
        files.publish(
            self.spark, f"{self.root}/manifests/{version:019}.json", manifest_json
        )

    def superseded_folders(self) -> list[str]:
        """List replaced partition folders, which a retention job may delete once readers finish."""
        manifest = self._manifest()
        unreferenced = set(files.find(self.spark, self.root, "version=*/part=*"))
        unreferenced -= set(manifest["parts"].values())
        superseded = (
            path for path in unreferenced if _parse_version(path) <= manifest["version"]
        )
        return sorted(f"{self.root}/{path}" for path in superseded)

    def _manifest(self) -> dict:
        latest_path = files.find_last(
            self.spark, f"{self.root}/manifests", "[0-9]*.json"
        )
        if latest_path is None:
            return {"version": -1, "parts": {}}
        return json.loads(files.read_text(self.spark, latest_path))


def day_partition(day: Column | str) -> Column:
    """Return the partition name for a calendar day, or ``undated`` if it is null."""
    return coalesce(date_format(day, "yyyy-MM-dd"), lit("undated"))


def collect_partitions(df: DataFrame, part_expr: Column) -> list[str]:
    """Collect the distinct partition names. ``part_expr`` must have low cardinality, like dates."""
    return [row[0] for row in df.select(part_expr).distinct().collect()]


def _parse_version(path: str) -> int:
    return int(path.split("/")[0].removeprefix("version="))
