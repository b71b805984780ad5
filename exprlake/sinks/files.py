"""Executor-side writers for explicitly named files: raw copies, reports and exports.

Each file is written atomically and overwrites any previous version, so task and job retries
are idempotent.
"""

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import run_file_path
from exprlake.session import execute
from exprlake.sources.files import read_file_chunks, flat_map_files, repartition_files
from exprlake.sources.line_files import aggregate_file_bytes
from exprlake.storage import arrow_path, exists, qualify_path, write_atomically


def copy_files(manifest: DataFrame, folder: str) -> None:
    """Copy each source file (``url``, ``content``) to ``folder/name``, decompressing if ``packed``.

    The copy fails if its checksum differs from ``sha256``, meaning the source changed after it was
    verified. Inline content is written without a shuffle; only URL-only rows are repartitioned.
    """
    root = qualify_path(manifest.sparkSession, folder)

    def copy_file(
        name: str, url: str, content: bytes | None, packed: bool, sha256: str
    ) -> list[tuple]:
        def read_verified_chunks() -> Iterator[bytes]:
            digest = hashlib.sha256()
            for chunk in read_file_chunks(url, content, packed):
                digest.update(chunk)
                yield chunk
            if digest.hexdigest() != sha256:
                raise OSError(f"{url} changed after it was verified")

        write_atomically(root, name, read_verified_chunks())
        return [(name,)]

    files = manifest.select("name", "url", "content", "packed", "sha256")
    inline = files.where(F.isnotnull("content"))
    external = files.where(F.isnull("content"))
    execute(
        flat_map_files(
            inline.union(repartition_files(external, "name")), copy_file, "name string"
        )
    )


def write_text_files(
    lines: DataFrame, file_name: str, order_by: Sequence[str], folder: str
) -> None:
    """Write each run's ``line`` values, sorted by ``order_by``, to a UTF-8 file in its subfolder."""
    root = qualify_path(lines.sparkSession, folder)

    def write_file(name: str, chunks: Iterator[bytes]) -> tuple:
        write_atomically(root, name, chunks)
        return (name,)

    lines_with_path = lines.withColumn("name", run_file_path(file_name))
    execute(
        aggregate_file_bytes(
            lines_with_path, "name", order_by, write_file, "name string"
        )
    )


def replace_existing_files(
    runs: DataFrame, file_name: str, text: str, folder: str
) -> None:
    """Overwrite each listed run's file with ``text``, skipping runs that have no such file."""
    if not exists(runs.sparkSession, folder):
        return
    root = qualify_path(runs.sparkSession, folder)

    def replace_file(name: str) -> Iterator[tuple]:
        fs, path = arrow_path(f"{root}/{name}")
        if fs.get_file_info(path).is_file:
            write_atomically(root, name, [text.encode()])
            yield (name,)

    execute(
        flat_map_files(
            runs.select(run_file_path(file_name).alias("name")),
            replace_file,
            "name string",
        )
    )
