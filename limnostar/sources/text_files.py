"""Read UTF-8 text files in parallel, with source file metadata for each line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from limnostar.sources.filesystem import glob, root_folder

# An ``archivo=<name>`` partition holds one source file split into consecutive, numbered parts.
_SOURCE_PARTITION_PATTERN = r"\Aarchivo=([^/]*)"
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
# Names that Spark's readers skip as hidden, and the subset that only holds metadata.
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")
_METADATA_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_superseded|_checkpoints|_staging-\w+|\..*\.crc"
)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of a file, folder tree or glob, without any byte order mark.

    Each row has ``texto``, the file's ``path``, the ``block`` it was read from (a byte offset),
    and ``line``, an id that increases monotonically within a block.
    """
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("texto"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )


def list_hidden_entries(spark: SparkSession, location: str) -> list[str]:
    """List the relative paths of hidden, non-metadata entries that :func:`read_lines` skips."""
    root = root_folder(spark, location)
    pattern = location
    hidden_paths = []
    while entries := glob(spark, pattern):
        for entry in entries:
            rel_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", entry)[len(root) + 1 :]
            *parents, name = rel_path.split("/")
            parents_visible = not any(map(_HIDDEN_NAME_PATTERN.fullmatch, parents))
            if (
                parents_visible
                and _HIDDEN_NAME_PATTERN.fullmatch(name)
                and not _METADATA_NAME_PATTERN.fullmatch(name)
            ):
                hidden_paths.append(rel_path)
        pattern += "/*"
    return hidden_paths


def relative_path(spark: SparkSession, location: str, path: Column) -> Column:
    """Decode a ``path`` from :func:`read_lines` and make it relative to ``location``."""
    abs_path = _percent_decode(regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""))
    return substr(abs_path, lit(len(root_folder(spark, location)) + 2))


def source_name(rel_path: Column) -> Column:
    """Return the source file name: the ``archivo`` partition value, or else the relative path."""
    partition_value = _percent_decode(
        regexp_extract(rel_path, _SOURCE_PARTITION_PATTERN, 1)
    )
    return when(rel_path.rlike(_SOURCE_PARTITION_PATTERN), partition_value).otherwise(
        rel_path
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
