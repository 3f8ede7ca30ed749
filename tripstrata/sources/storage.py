"""File system helpers for any storage Spark supports: local mounts, HDFS or object stores."""

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripstrata.errors import StorageError

# Object stores implement a move as a copy, which is I/O-bound, so moves run concurrently.
_MAX_CONCURRENT_MOVES = 16
_SCHEME_AND_HOST_PATTERN = re.compile(r"\A[^:/]+:(?://[^/]*)?")


@dataclass(frozen=True)
class StoredFile:
    folder: str
    name: str
    size: int
    modified_ms: int

    @property
    def path(self) -> str:
        return child(self.folder, self.name)


def child(location: str, *names: str) -> str:
    return "/".join([location.rstrip("/"), *names])


def escape_glob(location: str) -> str:
    """Escape glob characters such as ``*`` and brackets so that Spark's readers treat ``location`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _to_hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _resolve(spark: SparkSession, location: str):
    path = _to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def parent(spark: SparkSession, location: str) -> str:
    return _to_hadoop_path(spark, location).getParent().toString() or "."


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def _make_unique_folder(spark: SparkSession, within: str, label: str) -> str:
    location = child(within, f"{label}-{uuid.uuid4().hex}")
    make_folder(spark, location)
    return location


def make_application_folder(spark: SparkSession, within: str, label: str) -> str:
    """Create a uniquely named folder under ``within`` that is deleted when the application exits."""
    location = _make_unique_folder(spark, within, label)
    file_system, path = _resolve(spark, location)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, within: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``within`` that is deleted when the context exits."""
    location = _make_unique_folder(spark, within, label)
    try:
        yield location
    finally:
        file_system, path = _resolve(spark, location)
        file_system.delete(path, True)


def list_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """List the files directly in ``folder``, sorted by name. Returns an empty list if the folder does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.isDirectory(path):
        return []
    files = [
        StoredFile(
            folder,
            status.getPath().getName(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in file_system.listStatus(path)
        if status.isFile()
    ]
    return sorted(files, key=lambda file: file.name)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files visible to Spark's readers, as paths relative to ``folder``."""
    if not exists(spark, folder):
        return []
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    uris = reader.parquet(escape_glob(folder)).inputFiles()
    root = child(_SCHEME_AND_HOST_PATTERN.sub("", qualify_path(spark, folder)), "")
    return [
        unquote(_SCHEME_AND_HOST_PATTERN.sub("", uri)).removeprefix(root)
        for uri in uris
    ]


def move_files(
    spark: SparkSession, paths: Sequence[str], origin: str, target: str
) -> None:
    """Move files from ``origin`` to ``target``, preserving their relative ``paths``. Skips files already moved."""
    file_system, _ = _resolve(spark, origin)

    def move_file(path: str) -> None:
        source = _to_hadoop_path(spark, child(origin, path))
        destination = _to_hadoop_path(spark, child(target, path))
        source_exists = file_system.exists(source)
        if not (
            file_system.rename(source, destination)
            if source_exists
            else file_system.exists(destination)
        ):
            raise StorageError(f"Cannot move {path} from {origin} to {target}")

    for folder in {path.rpartition("/")[0] for path in paths}:
        file_system.mkdirs(_to_hadoop_path(spark, child(target, folder)))
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, paths))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source_path = _resolve(spark, source)
    target_path = _to_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise StorageError(f"Cannot move {source}: {target} exists already")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise StorageError(f"Cannot move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def require_reachable(spark: SparkSession, location: str) -> None:
    """Raise unless the storage is reachable and ``location`` is a folder or can be created as one. Writes nothing."""
    try:
        file_system, path = _resolve(spark, location)
        path = file_system.makeQualified(path)
        while path is not None and not file_system.exists(path):
            path = path.getParent()
        reachable = path is not None and file_system.isDirectory(path)
    except (Py4JJavaError, PySparkException) as error:
        raise StorageError(f"Storage is unreachable at {location}") from error
    if not reachable:
        raise StorageError(f"No folder can be made at {location}")


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise if overwriting ``target`` would delete ``source``."""
    if child(qualify_path(spark, source), "").startswith(
        child(qualify_path(spark, target), "")
    ):
        raise StorageError(f"Refusing to replace {target}: it holds {source}")


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a driver-local path that the cluster's executors cannot read."""
    is_local_mode = re.fullmatch(r"local(\[.*])?", spark.sparkContext.master)
    if is_local_mode or not qualify_path(spark, folder).startswith("file:"):
        return
    with temporary_folder(spark, folder, "probe") as probe_dir:
        write_text(spark, child(probe_dir, "mark"), "mark")
        try:
            spark.read.text(escape_glob(probe_dir)).count()
        except (Py4JJavaError, PySparkException) as error:
            raise StorageError(
                f"The executors do not see the folder {folder}"
            ) from error
