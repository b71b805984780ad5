"""List, read and hash landed files, given as rows of ``url``, ``landed_at`` and ``content``.

``content`` holds the raw bytes. If it is null, a task streams them from ``url``.
Spark's built-in file sources skip empty files and names that start with an underscore, are limited
to 2 GiB, and return partial data for corrupt gzip files, so this module uses ``zlib`` and
``hashlib``. Both are inherently sequential: each file is read by one task, in constant memory.
"""

import codecs
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.arrays import map_to_rows
from exprlake.session import default_task_count, write_through
from exprlake.storage import arrow_path, qualify_path

CHUNK_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_STRUCT = "struct<bytes long, md5 string, sha256 string>"
FILE_DIGEST_SCHEMA = f"url string, landed_at timestamp, stored {_DIGEST_STRUCT}, unpacked {_DIGEST_STRUCT}"
_LISTING_SCHEMA = "url string, landed_at timestamp, is_file boolean"


def flat_map_files(
    files: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``read_fn`` over rows on the executors, passing columns as keyword arguments."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_fn(**row)

    return map_to_rows(files, read_batches, schema)


def repartition_files(files: DataFrame, partition_col: str = "url") -> DataFrame:
    """Repartition a file listing across the cluster, even if the listing itself is small."""
    return files.repartition(default_task_count(files.sparkSession), partition_col)


def _read_raw_chunks(url: str, content: bytes | None) -> Iterator[bytes]:
    if content is None:
        filesystem, path = arrow_path(url)
        stream = filesystem.open_input_stream(path, compression=None)
    else:
        stream = pa.BufferReader(content)
    with stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = None
    for data in chunks:
        while data:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
            yield decompressor.decompress(data, CHUNK_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is None or not decompressor.eof:
        raise zlib.error("the gzip data is empty or cut short")


def read_file_chunks(
    url: str, content: bytes | None, packed: bool | None
) -> Iterator[bytes]:
    """Stream a file's bytes in chunks, decompressing them if ``packed`` is true.

    Decompression raises ``zlib.error`` unless the data consists only of complete gzip members.
    If ``packed`` is ``None``, compression is detected from the two gzip magic bytes.
    """
    chunks = _read_raw_chunks(url, content)
    if packed is None:
        first_chunk = next(chunks, b"")
        chunks = chain([first_chunk], chunks)
        packed = first_chunk.startswith(_GZIP_MAGIC)
    return _decompress_gzip(chunks) if packed else chunks


def _list_folder(url: str, recursive: bool) -> Iterator[tuple]:
    filesystem, path = arrow_path(url)
    for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        yield url + entry.path.removeprefix(path), entry.mtime, entry.is_file


def _stat_file(url: str) -> Iterator[tuple]:
    try:
        filesystem, path = arrow_path(url)
    except pa.ArrowInvalid:
        return
    entry = filesystem.get_file_info(path)
    yield url, entry.mtime, entry.is_file


def _to_file_refs(entries: DataFrame) -> DataFrame:
    files = repartition_files(entries.where("is_file"))
    return files.select("url", "landed_at", F.lit(None).cast("binary").alias("content"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under a folder regardless of name or size, scanning subfolders in parallel."""
    root = spark.range(1, numPartitions=1).select(
        F.lit(qualify_path(spark, folder)).alias("url")
    )
    top_level = flat_map_files(
        root.withColumn("recursive", F.lit(False)), _list_folder, _LISTING_SCHEMA
    )
    subfolders = repartition_files(top_level.where("NOT is_file")).select(
        "url", F.lit(True).alias("recursive")
    )
    entries = top_level.unionByName(
        flat_map_files(subfolders, _list_folder, _LISTING_SCHEMA)
    )
    return _to_file_refs(write_through(entries))


def find_existing_files(urls: DataFrame) -> DataFrame:
    """Return the files that exist at the absolute storage paths in ``url``, skipping other URLs."""
    entries = flat_map_files(
        repartition_files(urls.select("url").distinct()), _stat_file, _LISTING_SCHEMA
    )
    return _to_file_refs(write_through(entries))


def has_gzip_extension() -> Column:
    """Check whether a file's ``url`` ends with ``.gz``."""
    return F.col("url").endswith(".gz")


class _DigestAccumulator:
    """Wrap a chunk iterator, accumulating its size, MD5 and SHA-256 as it is consumed."""

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks, self.size = iter(chunks), 0
        self.md5 = hashlib.md5(usedforsecurity=False)
        self.sha256 = hashlib.sha256()

    def __iter__(self) -> Iterator[bytes]:
        for chunk in self.chunks:
            self.size += len(chunk)
            self.md5.update(chunk)
            self.sha256.update(chunk)
            yield chunk

    def of_all(self) -> tuple[int, str, str]:
        for _ in self:
            pass
        return self.size, self.md5.hexdigest(), self.sha256.hexdigest()


def _digest_file(
    url: str, landed_at: datetime, content: bytes | None
) -> Iterator[tuple]:
    raw_digest = _DigestAccumulator(_read_raw_chunks(url, content))
    try:
        decompressed_digest = _DigestAccumulator(_decompress_gzip(raw_digest)).of_all()
    except zlib.error:
        decompressed_digest = None
    yield url, landed_at, raw_digest.of_all(), decompressed_digest


def digest_files(files: DataFrame) -> DataFrame:
    """Compute each file's size, MD5 and SHA-256 as ``stored`` and, if valid gzip, ``unpacked``."""
    return flat_map_files(
        files.select("url", "landed_at", "content"), _digest_file, FILE_DIGEST_SCHEMA
    )


def _is_valid_text(chunks: Iterable[bytes]) -> bool:
    try:
        for _ in codecs.iterdecode(chunks, "utf-8"):
            pass
    except (zlib.error, UnicodeDecodeError):
        return False
    return True


def _text_sources(files: DataFrame, packed: Column | None) -> DataFrame:
    packed = has_gzip_extension() if packed is None else packed
    return files.select("url", "content", packed.alias("packed"))


def _hash_text_file(
    url: str, content: bytes | None, packed: bool | None
) -> Iterator[tuple]:
    text_digest = _DigestAccumulator(read_file_chunks(url, content, packed))
    yield url, text_digest.sha256.hexdigest() if _is_valid_text(text_digest) else None


def hash_text_files(files: DataFrame, packed: Column | None = None) -> DataFrame:
    """Return each file's ``url`` and text ``sha256``, null if :func:`read_file_lines` rejects it."""
    return flat_map_files(
        _text_sources(files, packed), _hash_text_file, "url string, sha256 string"
    )


def _read_line_blocks(
    url: str, content: bytes | None, packed: bool | None
) -> Iterator[tuple]:
    """Yield roughly chunk-sized blocks of complete lines, each with its starting line number."""
    if not _is_valid_text(read_file_chunks(url, content, packed)):
        yield url, 1, None
        return
    line_no, partial_line = 1, bytearray()
    for chunk in read_file_chunks(url, content, packed):
        complete_lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield url, line_no, (partial_line + complete_lines).decode()
            line_no += complete_lines.count(b"\n") + 1
            partial_line.clear()
        partial_line += remainder
    if partial_line:
        yield url, line_no, partial_line.decode()


def read_file_lines(files: DataFrame, packed: Column | None = None) -> DataFrame:
    """Read text files into rows of ``url``, ``line_no`` and ``line``.

    Files are decompressed where ``packed`` is true, which defaults to a ``.gz`` extension check.
    Where it is null, compression is detected from the content. A file with invalid gzip or UTF-8
    data yields a single row with a null line. The result is materialized so that files are not
    re-read and downstream stages can split a large file across many tasks.
    """
    sources = _text_sources(files, packed)
    blocks = flat_map_files(
        sources, _read_line_blocks, "url string, first_line long, block string"
    )
    lines = blocks.select(
        "url",
        "first_line",
        F.posexplode_outer(F.split("block", "\n")).alias("offset", "line"),
    )
    return write_through(
        lines.selectExpr("url", "first_line + offset AS line_no", "line")
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the URLs of files that fail decompression or are not valid UTF-8."""
    return hash_text_files(files).where(F.isnull("sha256")).select("url")


def _read_whole_file(url: str, content: bytes | None) -> Iterator[tuple]:
    yield url, b"".join(read_file_chunks(url, content, packed=False))


def read_file_bodies(files: DataFrame) -> DataFrame:
    """Read small files whole into ``url`` and ``body``. ``body`` is null for invalid UTF-8."""
    bodies = flat_map_files(
        files.select("url", "content"), _read_whole_file, "url string, body binary"
    )
    return bodies.withColumn("body", F.try_validate_utf8(F.col("body").cast("string")))
