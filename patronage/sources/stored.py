"""Mutable Parquet tables that stay readable if a job fails mid-write.

Each commit is written to a new numbered folder and becomes visible only once its marker file exists.
Nothing is overwritten or deleted in place. A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.support import filesystem
from patronage.support.joins import join_null_safe, lookup

_COMMIT_MARKER = "_COMMITTED"
_FULL, _CHANGES = "full", "changes"
_ANY_NUMBER = "[0-9]" * 10
_ANY_KIND = f"{{{_FULL},{_CHANGES}}}"

# One table in a commit: a DataFrame, or a function that writes the table to a given path.
CommitPart = DataFrame | Callable[[str], None]


class Commit(NamedTuple):
    """A completed commit. The tag identifies its input, such as a batch, so callers can avoid applying it twice."""

    number: int
    kind: str
    tag: str
    folder: str


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of commits, each of which atomically publishes one or more named tables."""

    spark: SparkSession
    path: str

    def newest_first(self, tag_pattern: str = "*") -> Iterator[Commit]:
        """Lazily yield the completed commits whose tag matches a glob pattern, newest first."""
        for folder in filesystem.iter_glob_reversed(
            self.spark, f"{self.path}/{_ANY_NUMBER}-{_ANY_KIND}-{tag_pattern}"
        ):
            if filesystem.exists(self.spark, f"{folder}/{_COMMIT_MARKER}"):
                yield _parse_commit(folder)

    def latest(self, tag_pattern: str = "*") -> Commit | None:
        """Return the latest completed commit whose tag matches a glob pattern, or None."""
        return next(self.newest_first(tag_pattern), None)

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def tags(self) -> list[str]:
        """Return the tags of all completed commits, oldest first."""
        return [commit.tag for commit in self.commits()]

    def next_number(self) -> int:
        """Return the next commit number, higher than that of any completed or incomplete commit."""
        folder = next(
            filesystem.iter_glob_reversed(
                self.spark, f"{self.path}/{_ANY_NUMBER}-{_ANY_KIND}-*"
            ),
            None,
        )
        return _parse_commit(folder).number + 1 if folder else 1

    def commit(self, tag: str, kind: str = _CHANGES, **parts: CommitPart) -> Commit:
        """Write the tables, then publish them by creating the commit marker."""
        folder = f"{self.path}/{self.next_number():010d}-{kind}-{validate_tag(tag)}"
        for name, part in parts.items():
            write = part.write.parquet if isinstance(part, DataFrame) else part
            write(f"{folder}/{name}")
        filesystem.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return _parse_commit(folder)

    def read_part(
        self, name: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the table `name` from the given commits, defaulting to all commits that contain it."""
        if commits is None:
            commits = [
                commit
                for commit in self.commits()
                if filesystem.exists(self.spark, f"{commit.folder}/{name}")
            ]
        if not commits:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self.spark.read.parquet(
            *[f"{commit.folder}/{name}" for commit in commits]
        )

    def read_latest(self, name: str) -> DataFrame:
        """Read the table `name` from the latest commit."""
        return self.read_part(name, list(islice(self.newest_first(), 1)))


@dataclass(frozen=True)
class KeyedTable(CommitLog):
    """A merge-on-read table whose upserts write only the changed rows.

    An upsert replaces all rows for its keys, and reads apply the upserts on top of the latest
    full snapshot. After `compact_after` upserts, compaction writes a new snapshot to bound the read cost.
    """

    key: Sequence[str]
    compact_after: int = 16

    def replace(
        self, snapshot: CommitPart, tag: str, **extra_parts: CommitPart
    ) -> None:
        """Replace the table's contents with `snapshot`. Any `extra_parts` are written in the same commit."""
        self.commit(tag, _FULL, rows=snapshot, **extra_parts)

    def upsert(
        self,
        df: DataFrame,
        tag: str,
        removed: DataFrame | None = None,
        **extra_parts: CommitPart,
    ) -> None:
        """Insert or replace the rows for every key in `df`, and delete the rows for the keys in `removed`."""
        changes_df = df.withColumn("_deleted", F.lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.withColumn("_deleted", F.lit(True)), allowMissingColumns=True
            )
        self.commit(
            tag,
            _CHANGES,
            rows=changes_df.withColumn("_commit", F.lit(self.next_number())),
            **extra_parts,
        )
        if len(self.live()) > self.compact_after:
            self.replace(self.read(), tag)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally filtered to the keys in `only`. Later commits do not affect the result."""

        def read_commits(commits: Sequence[Commit]) -> DataFrame:
            df = self.read_part("rows", commits)
            return (
                df
                if only is None
                else join_null_safe(df, only.select(*self.key), self.key, "left_semi")
            )

        live_commits = self.live()
        change_commits = [commit for commit in live_commits if commit.kind == _CHANGES]
        if not change_commits:
            return read_commits(live_commits)
        changes_df = latest_df = read_commits(change_commits)
        if len(change_commits) > 1:
            commit_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
            )
            latest_df = changes_df.withColumn("_age", commit_rank).filter(
                F.col("_age") == 1
            )
        latest_df = latest_df.filter(~F.col("_deleted")).drop(
            "_commit", "_deleted", "_age"
        )
        if live_commits[0].kind == _CHANGES:
            return latest_df
        unchanged_df = lookup(
            read_commits(live_commits[:1]),
            changes_df.select(*self.key).distinct(),
            self.key,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df)

    def superseded(self) -> list[str]:
        """Return the data folders that `read` no longer needs. They may be expired once older readers have finished."""
        live_commits = self.live()
        return [
            f"{commit.folder}/rows"
            for commit in self.commits()
            if commit.number < live_commits[0].number
        ]

    def live(self) -> list[Commit]:
        """Return the commits from the latest full snapshot onward, oldest first."""
        commits = []
        for commit in self.newest_first():
            commits.insert(0, commit)
            if commit.kind == _FULL:
                break
        return commits


def validate_tag(tag: str) -> str:
    """Return the tag, or raise ValueError if it is unsafe to use in a path or glob pattern."""
    if not re.fullmatch(r"[\w.-]+", tag, re.ASCII):
        raise ValueError(
            f"a tag may hold only letters, digits, points, hyphens and underscores: {tag!r}"
        )
    return tag


def _parse_commit(folder: str) -> Commit:
    number, kind, tag = folder.rsplit("/", 1)[1].split("-", 2)
    return Commit(int(number), kind, tag, folder)
