"""Helpers for distributing this library to executors and accessing files from Python workers."""

import io
import re
import uuid
import zipfile
from functools import cache
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillbook.session import create_scratch_folder


@cache
def ship_library(spark_context: SparkContext) -> None:
    """Ship this library to the executors once per context, so it need not be installed there."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that was already submitted with the application.
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    target = (
        create_scratch_folder(SparkSession.active())
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark_context.addPyFile(target.path)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:(//[^/]*)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped."""
    file_system, resolved_path = resolve_file_system(path)
    return file_system.open_input_file(resolved_path)
