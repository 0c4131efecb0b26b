"""Versioned output directories with atomic multi-table commits.

Spark writes each change to a new Parquet directory, ``<table>/<version>-<tag>``. A small JSON manifest per
version, ``_versions/<version>.json``, then lists the directories that make up each table. Readers use the
latest manifest, so they never see a partial commit, and a job that fails before writing it has no effect.
Files are never overwritten or deleted. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    element_at,
    lit,
    row_number,
    split,
)
from pyspark.sql.types import LongType, StructType

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.key_sets import KeySet, build_key_bitmaps
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import COMPACT_PARQUET_OPTIONS, new_scratch_path

# Above this threshold, a table's recent appends are compacted into one directory. Older data is not rewritten.
MAX_APPENDS = 64


@dataclass(frozen=True)
class Append:
    """Insert rows whose keys are not yet in the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing any existing row with the same key."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with these rows."""

    rows: DataFrame


Change = Append | Upsert | Replace
Changes = Mapping[str, Change]


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout: base rows in ``written``, superseded by rows in ``patches`` with the same ``key``.

    ``archive`` holds rows that are not expected to change again. While ``extends_opening`` is set, the table also
    includes its initial rows, which have not been copied yet. For a bigint key, ``patched_keys`` holds each patch's
    ``KeySet``, so that superseded rows can be filtered out without shuffling the table.
    """

    schema: dict
    folders: Sequence[str] = ()
    appends: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    archive: Sequence[str] = ()
    extends_opening: bool = False
    patched_keys: Sequence[str] = ()

    @property
    def written(self) -> list[str]:
        return [*self.archive, *self.folders, *self.appends]


@dataclass(frozen=True)
class Version:
    """A snapshot of the output. ``marks`` record the work it includes; a draft is visible only to the writer."""

    number: int = 0
    tables: Mapping[str, TableLayout] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)
    draft: bool = False


class Store:
    """The versioned tables in one output directory. If ``folder`` is omitted, a temporary scratch path is used."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, drafts: bool = True
    ):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark)).rstrip("/")
        self.version = self._load(self._newest_number())
        while self.version.draft and not drafts:
            self.version = self._load(self.version.number - 1)

    def __contains__(self, name: str) -> bool:
        return name in self.version.tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(f"{self.folder} holds no table {name!r}")
        return self._rows(name, self.version.tables[name])

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external readers."""
        layout = self.version.tables[name]
        if layout.patches or layout.extends_opening:
            raise ValueError(
                f"{name!r} has changes that are not merged yet; commit({{}}) merges them"
            )
        return self._addresses(layout.written)

    def opening_rows(self, name: str) -> DataFrame | None:
        """Return a table's initial rows, before its first change. The base class has none."""
        return None

    def final_rows(self, name: str) -> Column | None:
        """Return a non-nullable predicate that selects the rows to archive. The base class archives nothing."""
        return None

    def commit(
        self,
        changes: Changes,
        *,
        marks: Mapping[str, object] | None = None,
        draft: bool = False,
        patches: int = 0,
    ) -> None:
        """Write the changes and commit them as the next version.

        A table is compacted when it has more than ``patches`` unmerged upserts: batch jobs leave plain Parquet
        directories, while streams write only each micro-batch's changes. A draft defers copying the initial rows.
        """
        tables = dict(self.version.tables)

        def needs_rewrite(layout: TableLayout) -> bool:
            return len(layout.patches) > patches or (
                layout.extends_opening and not draft
            )

        def update_table(name: str) -> TableLayout:
            layout = (
                self._apply(name, changes[name]) if name in changes else tables[name]
            )
            return self._merge(name, layout) if needs_rewrite(layout) else layout

        names = sorted(
            {
                *changes,
                *(name for name, layout in tables.items() if needs_rewrite(layout)),
            }
        )
        tables.update(zip(names, run_concurrently(self.spark, update_table, names)))
        version = Version(
            self.version.number + 1,
            tables,
            {**self.version.marks, **(marks or {})},
            draft,
        )
        self._listing(version.number).create_text(json.dumps(asdict(version)))
        self.version = version

    def write(self, name: str, change: Change) -> DataFrame:
        """Commit one change and return the updated table."""
        self.commit({name: change})
        return self.read(name)

    def new_folder(self, name: str) -> str:
        """Return a unique path, relative to the output directory, for data files of the next version."""
        return f"{name}/{self.version.number + 1:06d}-{uuid4().hex[:8]}"

    def _apply(self, name: str, change: Change) -> TableLayout:
        """Write the change's rows and return the updated table layout."""
        previous_layout = self.version.tables.get(name)
        rows = (
            change.rows.sortWithinPartitions(*change.key)
            if isinstance(change, Upsert)
            else change.rows
        )
        folder = self._save(name, rows)
        existing = (
            self._rows(name, previous_layout)
            if previous_layout
            else self.opening_rows(name)
        )
        if existing is None or isinstance(change, Replace):
            return TableLayout(change.rows.schema.jsonValue(), [folder])

        schema = existing.unionByName(change.rows).schema.jsonValue()
        layout = (
            replace(previous_layout, schema=schema)
            if previous_layout
            else TableLayout(schema, extends_opening=True)
        )
        if isinstance(change, Upsert):
            return self._with_patch(name, layout, folder, list(change.key))
        appends = [*layout.appends, folder]
        if len(appends) <= MAX_APPENDS:
            return replace(layout, appends=appends)
        return replace(
            layout,
            folders=[*layout.folders, self._save(name, self._scan(layout, appends))],
            appends=[],
        )

    def _with_patch(
        self, name: str, layout: TableLayout, folder: str, key: list[str]
    ) -> TableLayout:
        keys = self._scan(layout, [folder]).select(key)
        if [column.dataType for column in keys.schema] == [LongType()]:
            layout = replace(
                layout,
                patched_keys=[
                    *layout.patched_keys,
                    self._save(name, build_key_bitmaps(keys, *key)),
                ],
            )
        return replace(layout, patches=[*layout.patches, folder], key=key)

    def _superseded(
        self, rows: DataFrame, layout: TableLayout, wanted: bool
    ) -> DataFrame:
        """Return the rows superseded by a patch if ``wanted`` is true, otherwise the remaining rows."""
        if len(layout.patched_keys) < len(layout.patches):
            patches = self._scan(layout, layout.patches)
            return rows.join(
                patches, list(layout.key), "left_semi" if wanted else "left_anti"
            )
        reader = self.spark.read.schema(build_key_bitmaps(rows, *layout.key).schema)
        keys = KeySet(reader.parquet(*self._addresses(layout.patched_keys)))
        return (keys.keep if wanted else keys.drop)(rows, *layout.key)

    def _merge(self, name: str, layout: TableLayout) -> TableLayout:
        """Compact a table, merging in its patches and initial rows. Unpatched archive directories are not rewritten."""
        if (is_final := self.final_rows(name)) is None:
            return TableLayout(
                layout.schema, [self._save(name, self._rows(name, layout))]
            )
        patched_folders = (
            self._patched_archive(layout) if layout.archive and layout.patches else []
        )
        rows = self._rows(name, replace(layout, archive=patched_folders))
        active_folder, archive_folder = run_concurrently(
            self.spark,
            lambda predicate: self._save(name, rows.filter(predicate)),
            [~is_final, is_final],
        )
        return TableLayout(
            layout.schema,
            [active_folder],
            archive=[
                *(folder for folder in layout.archive if folder not in patched_folders),
                archive_folder,
            ],
        )

    def _patched_archive(self, layout: TableLayout) -> list[str]:
        folder_col = element_at(split("_metadata.file_path", "/"), -2).alias("_folder")
        keys = self._scan(layout, layout.archive).select(*layout.key, folder_col)
        patched_names = (
            self._superseded(keys, layout, wanted=True)
            .agg(collect_set("_folder"))
            .first()[0]
        )
        return [
            folder for folder in layout.archive if basename(folder) in patched_names
        ]

    def _save(self, name: str, rows: DataFrame) -> str:
        folder = self.new_folder(name)
        rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{self.folder}/{folder}")
        return folder

    def _scan(self, layout: TableLayout, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(layout.schema)).parquet(
            *self._addresses(folders)
        )

    def _rows(self, name: str, layout: TableLayout) -> DataFrame:
        dfs = [self.opening_rows(name)] if layout.extends_opening else []
        if layout.written:
            dfs.append(self._scan(layout, layout.written))
        rows = union_all(dfs)
        if layout.patches:
            latest_rows = _latest_patch_rows(
                [self._scan(layout, [patch]) for patch in layout.patches],
                list(layout.key),
            )
            rows = self._superseded(rows, layout, wanted=False).unionByName(latest_rows)
        return rows.select(StructType.fromJson(layout.schema).names)

    def _addresses(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in folders]

    def _listing(self, number: int) -> Location:
        return Location(self.spark, f"{self.folder}/_versions/{number:06d}.json")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on versions having no gaps."""
        upper_bound = 1
        while self._listing(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._listing(n).exists(),
        )

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        manifest = json.loads(self._listing(number).read_text())
        return Version(
            **{
                **manifest,
                "tables": {
                    name: TableLayout(**layout)
                    for name, layout in manifest["tables"].items()
                },
            }
        )


def _latest_patch_rows(patches: list[DataFrame], key: list[str]) -> DataFrame:
    """Return the latest row for each key across the patches. Keys must be unique within a patch."""
    if len(patches) == 1:
        return patches[0]
    combined = union_all(
        patch.withColumn("_patch", lit(n)) for n, patch in enumerate(patches)
    )
    recency_rank = row_number().over(Window.partitionBy(key).orderBy(desc("_patch")))
    return (
        combined.withColumn("_patch", recency_rank)
        .filter(col("_patch") == 1)
        .drop("_patch")
    )
