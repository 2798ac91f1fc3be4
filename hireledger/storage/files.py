"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Validate and return a folder name, rejecting path traversal and names that readers treat as hidden."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_=-]*", name):
        raise ValueError(
            f"{name!r} cannot name a folder; use letters, digits and hyphens"
        )
    return name


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class StoragePath:
    """A Hadoop path whose file system is resolved from its scheme and accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def sql_literal(self) -> str:
        return to_sql_literal(self.qualified())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create_marker(self) -> None:
        """Create an empty marker file. Fails if the path already exists."""
        self._files.create(self._path, False).close()

    def total_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this folder within the same file system. Fails if `target` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a temporary folder. Fails if the path already exists.

        The folder is deleted when the application exits or the returned cleanup function is called.
        """
        if self.exists():
            raise FileExistsError(self.qualified())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

        def delete_folder() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return delete_folder


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move folders from source to target in order, rolling back the completed moves if one fails."""
    with ExitStack() as rollback:
        for move in moves:
            source, target = (StoragePath(spark, path) for path in move)
            source.move_to(target)
            rollback.callback(target.move_to, source)
        rollback.pop_all()


@dataclass(frozen=True)
class StagingFolder:
    """A staging area at `root` for an output folder. `names` lists the subfolders to publish."""

    root: str
    names: list[str] = field(default_factory=list)

    def of(self, name: str) -> str:
        """Register the subfolder `name` for publishing and return its staging path."""
        self.names.append(name)
        return f"{self.root}/{name}"


@contextmanager
def replacing(spark: SparkSession, root: str) -> Iterator[StagingFolder]:
    """Replace subfolders of `root` with their staged versions on exit. If anything fails, none are replaced.

    The previous contents are archived under `<root>/superseded`.
    """
    root = root.rstrip("/")
    release_id = uuid4().hex
    moves = []
    staging = StagingFolder(f"{root}/drafts/{release_id}")
    delete_staging = StoragePath(spark, staging.root).create_temporary_folder()
    try:
        yield staging
        for name in staging.names:
            if StoragePath(spark, f"{root}/{name}").exists():
                moves.append(
                    (f"{root}/{name}", f"{root}/superseded/{name}-{release_id}")
                )
            moves.append((f"{staging.root}/{name}", f"{root}/{name}"))
        move_all(spark, moves)
    finally:
        delete_staging()


def write_or_replace(
    spark: SparkSession, root: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Write `<root>/<name>` with `write_fn` and return its path, staging the output first if the folder exists."""
    folder = f"{root.rstrip('/')}/{name}"
    if StoragePath(spark, folder).exists():
        with replacing(spark, root) as staging:
            write_fn(staging.of(name))
        spark.catalog.refreshByPath(folder)
    else:
        write_fn(folder)
    return folder
