"""An append-only, versioned Parquet table that supports appends and upserts.

Committed files are never modified or deleted. Each write goes to a new ``commit=N`` directory and
becomes visible only once the empty marker file ``_commits/N.<kind>`` exists. Partial writes are
therefore invisible, readers get snapshot isolation, and a load writes only the rows it changes.
Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from gradehouse import storage
from gradehouse.schema import Table
from gradehouse.sources.layout import write_files
from gradehouse.sources.tables import create_empty_df, read_parquet

CREATE = "create"
LINK = "link"
REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

# Number of small commits that triggers a minor compaction when ``folding`` is enabled.
FOLD_COMMITS = 16

_OPEN_SCANS = 16


class Commit(NamedTuple):
    """A commit log entry.

    A nonzero ``tier`` marks a compaction, which changes no data but supersedes all earlier commits
    from ``first`` onwards.
    """

    number: int
    kind: str
    tier: int = 0
    first: int = 0

    @property
    def starts_over(self) -> bool:
        return self.kind not in (APPEND, UPSERT)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is not committed because the table was modified concurrently."""


class VersionedTable:
    """Versioned storage for ``table``, in its own directory under ``root``.

    ``folding`` enables minor compaction, which merges earlier small commits before a write and
    suits long series of small writes. Only :meth:`compact` rewrites the base commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: Table, *, folding: bool = False
    ):
        self.spark = spark
        self.table = table
        self.location = f"{str(root).rstrip('/')}/{table.name}"
        self._folding = folding
        self._notes: dict[Commit, dict] = {}
        self._scans: dict[tuple[Commit, ...], DataFrame] = {}

    def exists(self) -> bool:
        return bool(self._live_commits())

    def is_empty(self) -> bool:
        commits = self.data_commits()
        if commits and self._note(commits[-1]).get("rows"):
            return False
        return not commits or self._scan(commits).isEmpty()

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of the table at ``version``, by default the latest.

        Later writes do not affect the snapshot. A missing table reads as empty.
        """
        newer_commits = [] if version is None else self.changes_since(version)
        return self.last_rows(
            self.data_commits(newer_commits[0].number if newer_commits else None)
        )

    def version(self) -> int:
        """Return the current version, which increases with every commit."""
        return max((commit.number for commit in self._live_commits()), default=0)

    def source_version(self) -> Any:
        """Return the source version processed by the last write to a derived table."""
        return self._last_note().get("source_version")

    def buckets(self) -> int | None:
        """Return the number of buckets, or ``None`` if the table is not bucketed."""
        return self._last_note().get("buckets")

    def changes_since(self, version: int) -> list[Commit]:
        """Return the commits after ``version``, excluding table creation and compactions."""
        newer_commits = (
            commit for commit in self._commits() if commit.number > version
        )
        return [
            commit
            for commit in newer_commits
            if commit.kind != CREATE and not commit.tier
        ]

    def written_since(self, version: int | None, kind: str) -> DataFrame | None:
        """Return the rows written after ``version``.

        Returns ``None`` if ``version`` is ``None`` or any later change is not of type ``kind``.
        """
        if version is None:
            return None
        changes = self.changes_since(version)
        return (
            self._scan(changes)
            if all(commit.kind == kind for commit in changes)
            else None
        )

    def rows_written_since(self, version: int) -> int:
        return sum(
            self._note(commit).get("rows", 0) for commit in self.changes_since(version)
        )

    def highest_id(self) -> int:
        """Return the maximum surrogate key in use, at least 0. New keys are assigned above it."""
        commits = self.data_commits()
        if not commits:
            return 0
        # Metadata for linked data is computed lazily, so it is only scanned once ids are needed.
        if not (note := self._note(commits[-1])):
            (max_id,) = self._scan(commits).agg(F.max(self.table.id_column)).first()
            self._write_note(commits[-1], note := {"highest_id": max(0, max_id or 0)})
        return note["highest_id"]

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            commit = self._next_commit(CREATE)
            create_empty_df(self.spark, self.table).write.parquet(self.folder(commit))
            self._publish(commit)

    def link(self, location: str) -> None:
        """Replace the contents with a read-only reference to the Parquet data at ``location``."""
        commit = self._next_commit(LINK)
        target = storage.qualify_path(self.spark, location)
        storage.create_text_file(self.spark, f"{self.folder(commit)}/_target", target)
        self._publish(commit)

    def link_target(self) -> str | None:
        """Return the path of the linked data, or ``None`` if the table does not reference any."""
        links = [commit for commit in self.data_commits() if commit.kind == LINK]
        return self._target(links[0]) if links else None

    def replace(
        self,
        rows: DataFrame,
        *,
        source_version: Any = None,
        reserved_ids: int = 0,
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which already have ids. Return the written rows."""
        commit = self._next_commit(REPLACE)
        return self._write(commit, rows, reserved_ids or None, source_version, buckets)

    def append(self, rows: DataFrame, *, source_version: Any = None) -> DataFrame:
        """Append rows whose keys are new, assigning any missing ids. Return the written rows."""
        self._fold()
        return self._write(
            self._next_commit(APPEND), rows, self._ids_above(0), source_version
        )

    def upsert(
        self, rows: DataFrame, *, source_version: Any = None, reserved_ids: int = 0
    ) -> DataFrame:
        """Insert or update one row per key. Return the written rows.

        Missing ids are assigned above both the maximum id in use and ``reserved_ids``.
        """
        self._fold()
        commit = self._next_commit(UPSERT if self.data_commits() else REPLACE)
        return self._write(commit, rows, self._ids_above(reserved_ids), source_version)

    def has_upserts(self) -> bool:
        """Return whether any upserts must be merged on read. Compaction removes that cost."""
        return any(commit.kind == UPSERT for commit in self._live_commits())

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table as one plain Parquet directory. Later writes inherit ``buckets``."""
        is_compacted = [commit.kind for commit in self.data_commits()] in (
            [],
            [REPLACE],
        )
        if not is_compacted or buckets not in (None, self.buckets()):
            self._rewrite(
                self._next_commit(REPLACE)._replace(tier=1), self.read(), buckets
            )

    def live_folders(self) -> list[str]:
        """Return the directories of the current snapshot. A compacted table has exactly one."""
        return [self.folder(commit) for commit in self._live_commits()]

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and failed writes.

        A retention policy may delete them once no reader is using them.
        """
        live_versions = {commit.number for commit in self._live_commits()}
        folders = storage.list_names(self.spark, self.location, "commit=*")
        version_by_path = {
            **{
                f"{self.location}/{name}": int(name.partition("=")[2])
                for name in folders
            },
            **{self._marker(commit): commit.number for commit in self._commits()},
        }
        # A version above the latest commit may belong to a write that is still in progress.
        obsolete_versions = set(range(max(live_versions, default=0))) - live_versions
        return [
            path
            for path, version in version_by_path.items()
            if version in obsolete_versions
        ]

    def data_commits(self, before: int | None = None) -> list[Commit]:
        """Return the live commits that hold data, optionally as of just before commit ``before``."""
        return [
            commit for commit in self._live_commits(before) if commit.kind != CREATE
        ]

    def folder(self, commit: Commit) -> str:
        return f"{self.location}/commit={commit.number}"

    def last_rows(self, commits: list[Commit]) -> DataFrame:
        """Return the latest row for each key across ``commits``."""
        upserts = [commit for commit in commits if commit.kind == UPSERT]
        base_df = self._scan([commit for commit in commits if commit.kind != UPSERT])
        if not upserts:
            return base_df

        delta_df = self._open(*upserts)
        join_condition = " AND ".join(
            f"settled.{name} {'<=>' if name in self.table.optional else '='} changed.{name}"
            for name in self.table.key
        )
        aliased_df = delta_df.alias("changed")
        unchanged_df = base_df.alias("settled").join(
            aliased_df, expr(join_condition), "left_anti"
        )
        if len(upserts) > 1:
            window = Window.partitionBy(*self.table.key).orderBy(desc("commit"))
            delta_df = delta_df.withColumn("age", row_number().over(window)).filter(
                "age = 1"
            )
        return unchanged_df.union(delta_df.drop("commit", "age"))

    def _ids_above(self, reserved_ids: int) -> int | None:
        return max(reserved_ids, self.highest_id()) if self.table.id_column else None

    def _fold(self) -> None:
        """Compact consecutive commits of the same tier, so each row is rewritten once per tier."""
        while self._folding and len(deltas := self.data_commits()[1:]) >= FOLD_COMMITS:
            tier = deltas[-1].tier
            batch = list(
                takewhile(lambda commit: commit.tier == tier, reversed(deltas))
            )[::-1]
            if len(batch) < FOLD_COMMITS:
                return
            kind = UPSERT if any(commit.kind == UPSERT for commit in batch) else APPEND
            compaction = self._next_commit(kind)._replace(
                tier=tier + 1, first=batch[0].number
            )
            self._rewrite(compaction, self.last_rows(batch))

    def _rewrite(
        self, commit: Commit, rows: DataFrame, buckets: int | None = None
    ) -> None:
        self._write(commit, rows, self._ids_above(0), self.source_version(), buckets)

    def _write(
        self,
        commit: Commit,
        rows: DataFrame,
        id_offset: int | None,
        source_version: Any,
        buckets: int | None = None,
    ) -> DataFrame:
        expected_commits = self._live_commits()
        folder = self.folder(commit)
        buckets = self.table.bucket_by and (buckets or self.buckets())
        stats = write_files(rows, self.table, folder, id_offset, buckets)
        if not stats.rows and not commit.starts_over:
            fs, commit_path = storage.get_fs_and_path(self.spark, folder)
            fs.delete(commit_path, True)
            return self._scan([])

        note = stats._replace(
            highest_id=max(0, id_offset or 0, stats.highest_id)
        )._asdict()
        self._write_note(
            commit, note | {"source_version": source_version, "buckets": buckets}
        )
        if self._live_commits() != expected_commits:
            raise ConcurrentWriteError(
                f"Another job changed {self.location}; run this one again."
            )
        self._publish(commit)
        return self._scan([commit])

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Return all rows in ``commits`` without deduplicating by key."""
        dfs = [self._open(commit) for commit in commits if commit.kind == LINK]
        if written_commits := [commit for commit in commits if commit.kind != LINK]:
            dfs.append(self._open(*written_commits).drop("commit"))
        return reduce(DataFrame.union, dfs or [create_empty_df(self.spark, self.table)])

    def _open(self, *commits: Commit) -> DataFrame:
        """Read either a link's target, or written commits with their ``commit`` partition column.

        Recently opened DataFrames are reused to avoid listing their files again.
        """
        if (df := self._scans.get(commits)) is not None:
            return df
        table = self.table
        if commits[0].kind == LINK:
            df = read_parquet(self.spark, self._target(commits[0]), table)
        else:
            notes = map(self._note, commits if table.full_types else ())
            wide_cols = {
                name for note in notes for name in note.get("wide", table.full_types)
            }
            reader = self.spark.read.schema(f"{table.ddl_with(wide_cols)}, commit int")
            folders = [storage.escape_glob(self.folder(commit)) for commit in commits]
            stored_df = reader.option("basePath", self.location).parquet(*folders)
            df = table.in_full(stored_df, wide_cols, "`commit`")
        self._scans = dict([*self._scans.items(), (commits, df)][-_OPEN_SCANS:])
        return df

    def _target(self, link: Commit) -> str:
        return storage.read_text(self.spark, f"{self.folder(link)}/_target")

    def _commits(self) -> list[Commit]:
        names = storage.list_names(self.spark, f"{self.location}/_commits", "[0-9]*")
        markers = (name.split(".") for name in names)
        return sorted(
            Commit(int(number), kind, *map(int, rest))
            for number, kind, *rest in markers
        )

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the latest base commit and all later commits not superseded by a compaction."""
        live: list[Commit] = []
        for commit in takewhile(
            lambda commit: commit.number != before, self._commits()
        ):
            if commit.starts_over or commit.tier:
                live = [earlier for earlier in live if earlier.number < commit.first]
            live.append(commit)
        return live

    def _next_commit(self, kind: str) -> Commit:
        """Return a commit with the next number not used by a committed or failed write."""
        number = self.version() + 1
        while storage.exists(self.spark, self.folder(Commit(number, kind))):
            number += 1
        return Commit(number, kind)

    def _note(self, commit: Commit) -> dict:
        """Return the commit's metadata, which is stored to avoid scanning its data."""
        note_path = f"{self.folder(commit)}/_note"
        if commit not in self._notes and storage.exists(self.spark, note_path):
            self._notes[commit] = json.loads(storage.read_text(self.spark, note_path))
        return self._notes.get(commit, {})

    def _last_note(self) -> dict:
        commits = self.data_commits()
        return self._note(commits[-1]) if commits else {}

    def _write_note(self, commit: Commit, note: dict) -> None:
        self._notes[commit] = note
        storage.create_text_file(
            self.spark, f"{self.folder(commit)}/_note", json.dumps(note)
        )

    def _publish(self, commit: Commit) -> None:
        storage.create_text_file(self.spark, self._marker(commit))

    def _marker(self, commit: Commit) -> str:
        name = ".".join(map(str, commit if commit.tier else commit[:2]))
        return f"{self.location}/_commits/{name}"
