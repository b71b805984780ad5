"""File and directory utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves identically on every executor."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob, relative to that folder."""
    filesystem, path = hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = (
        entry.getPath().toString() for entry in filesystem.globStatus(path) or ()
    )
    return sorted(
        "/".join(uri.split("/")[-1 - pattern.count("/") :]) for uri in matches
    )


def claim_folder(spark: SparkSession, folder: str, marker_name: str) -> bool:
    """Try to claim a folder by creating it with an empty marker file; return whether it worked.

    The folder is staged and then renamed into place, so the first writer wins. On stores without
    atomic directory renames, callers must not run concurrently.
    """
    staging_dir = f"{folder.rpartition('/')[0]}/_{marker_name}"
    filesystem, marker_path = hadoop_path(spark, f"{staging_dir}/{marker_name}")
    filesystem.create(marker_path, False).close()
    filesystem.rename(marker_path.getParent(), hadoop_path(spark, folder)[1])
    return exists(spark, f"{folder}/{marker_name}")


def arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location, for use on executors."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return filesystem, root.rstrip("/") + path


def write_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write ``folder/name`` via a temporary file so that readers never see a partial write."""
    filesystem, root = arrow_path(folder)
    temp_path = f"{root}/_partial/{uuid.uuid4().hex}"
    target_path = f"{root}/{name}"
    filesystem.create_dir(f"{root}/_partial")
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.create_dir(target_path.rpartition("/")[0])
    filesystem.move(temp_path, target_path)
