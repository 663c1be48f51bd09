"""File operations that DataFrame writers do not provide, using the session's Hadoop file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

REPLACED = "_replaced"
_COPY_BUFFER_BYTES = 1 << 20
# Auxiliary files that Spark's writers leave alongside the data in a table directory.
_WRITER_FILES = ("_SUCCESS", "_temporary", ".*.crc")


def replace_table(
    rows: DataFrame,
    uri: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: str,
) -> None:
    """Write a table via a staging directory, overwriting any existing one. See ``replacing``."""
    output_patterns = (
        f"{partition_by}=*" if partition_by else f"part-*.{file_format}",
    )
    with replacing(rows.sparkSession, uri, output_patterns) as staging_path:
        rows.write.save(staging_path, file_format, partitionBy=partition_by, **options)


@contextmanager
def replacing(spark: SparkSession, uri: str, own: Sequence[str]) -> Iterator[str]:
    """Yield a staging path, then replace the directory at ``uri`` with the one written there.

    On failure, the existing directory stays in place. On success, it is moved to a sibling
    ``_replaced`` directory for its owner to delete. A directory with entries that do not match the
    ``own`` glob patterns is not treated as previous output and raises ``FileExistsError``.
    """
    target = Folder(spark, uri)
    for entry_name in target.names():
        if not any(
            fnmatchcase(entry_name, pattern) for pattern in (*own, *_WRITER_FILES)
        ):
            raise FileExistsError(
                f"{uri} is not an earlier result: it holds {entry_name}"
            )
    parent, name = target.split()
    with parent.scratch() as staging_dir:
        yield staging_dir.path(name)
        backup_path = parent.path(f"{REPLACED}/{name}-{uuid.uuid4().hex}")
        if target_existed := parent.holds(name):
            parent.move(target.uri, backup_path)
        try:
            parent.move(staging_dir.path(name), target.uri)
        except BaseException:
            if target_existed:
                parent.move(backup_path, target.uri)
            raise


class Folder:
    """A directory in shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop.fs.Path(f"{self.uri}/")
        self._system = self._root.getFileSystem(self._settings)

    def path(self, name: str) -> str:
        """Return the URI of a file or subdirectory in this directory."""
        return f"{self.uri}/{name}"

    def split(self) -> tuple[Folder, str]:
        """Return the parent directory and this directory's name."""
        qualified_path = self._system.makeQualified(self._root)
        return (
            Folder(self.spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names that match a glob pattern, excluding empty files."""
        if not self._system.exists(self._root):
            return []
        statuses = self._system.listStatus(
            self._root, self._hadoop.fs.GlobFilter(pattern)
        )
        return sorted(
            s.getPath().getName() for s in statuses if s.isDirectory() or s.getLen()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._child(name))) as in_stream:
            return bytes(
                self._hadoop.io.IOUtils.readFullyToByteArray(in_stream)
            ).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, which must not already exist."""
        with closing(self._system.create(self._child(name), False)) as out_stream:
            out_stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename one URI to another on this file system. A file overwrites an existing file."""
        fs = self._hadoop.fs
        self._system.mkdirs(fs.Path(target).getParent())
        file_context = fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        options = self._java_array(fs.Options.Rename, [fs.Options.Rename.OVERWRITE])
        file_context.rename(fs.Path(source), fs.Path(target), options)

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Concatenate files into a new one, using native concat on HDFS or else a buffered copy."""
        target_path = self._child(name)
        if self._system.hasPathCapability(target_path, "fs.capability.paths.concat"):
            self.write_text(name, "")
            part_paths = self._java_array(
                self._hadoop.fs.Path, [self._child(part) for part in parts]
            )
            self._system.concat(target_path, part_paths)
            return
        with closing(self._system.create(target_path, False)) as out_stream:
            for part in parts:
                with closing(self._system.open(self._child(part))) as in_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        in_stream, out_stream, _COPY_BUFFER_BYTES, False
                    )

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a hidden temporary subdirectory that is deleted on exit, even after a failure."""
        temp_dir = Folder(self.spark, self.path(f"_scratch-{uuid.uuid4().hex}"))
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._root, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a staging directory in which to write ``name``, then move ``name`` into place.

        The file or directory is published with a single rename, so readers never see partial output.
        """
        with self.scratch() as staging_dir:
            yield staging_dir
            self.move(staging_dir.path(name), self.path(name))

    def publish_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        with self.publishing(name) as staging_dir:
            staging_dir.write_text(name, text)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop.fs.Path(self.path(name))

    def _java_array(
        self, element_type: JavaObject, values: Sequence[JavaObject]
    ) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
