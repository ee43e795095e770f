"""Versioned commits for replacing an output atomically.

Each version is written directly to the next `version-N` folder and committed by adding a `_COMMITTED` marker
file. No folder is renamed, so this also works on object stores. The marker is a manifest of the folders that
make up the output, one per line, and `_current` holds a copy of the latest manifest for external readers.

A run deletes its own obsolete versions, retaining the latest `spark.tallyweir.keptVersions`. It never deletes
versions written by earlier runs; use `list_obsolete_versions` to find those.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import SparkSession

from tallyweir.sources import storage

RETAINED_VERSIONS_SETTING = "spark.tallyweir.keptVersions"
# Retain the previous version so that in-flight reads can finish.
DEFAULT_RETAINED_VERSIONS = 2
MARKER, POINTER = "_COMMITTED", "_current"

_VERSION_PATTERN = re.compile(r"version-\d{8}")
_written_versions: defaultdict[tuple[str, str], set[str]] = defaultdict(set)


@dataclass
class Version:
    """A pending version at `path`. `parts` lists the paths to commit, relative to the output folder."""

    name: str
    path: str
    parts: list[str]


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in storage.list_child_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def _iter_commits(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield the parts of each committed version, newest first."""
    for name in reversed(_list_versions(spark, folder)):
        if storage.exists(spark, f"{folder}/{name}/{MARKER}"):
            yield storage.read_bytes(
                spark, f"{folder}/{name}/{MARKER}"
            ).decode().splitlines()


def get_current_parts(spark: SparkSession, folder: str) -> list[str]:
    """Return the latest commit's paths relative to `folder`, or an empty list if nothing was committed."""
    return next(_iter_commits(spark, folder), [])


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the latest version path of a fully overwritten output, or `folder` if it has no committed versions."""
    parts = get_current_parts(spark, folder)
    return f"{folder}/{parts[-1]}" if parts else folder


def list_obsolete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of older versions that no retained commit references, including failed attempts."""
    n_retained = max(
        int(spark.conf.get(RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS))),
        1,
    )
    in_use = {
        part.split("/")[0]
        for parts in islice(_iter_commits(spark, folder), n_retained)
        for part in parts
    }
    return [
        name
        for name in _list_versions(spark, folder)
        if name not in in_use and name < max(in_use, default="")
    ]


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the next version of `folder` and commit it if the block succeeds. Not safe for concurrent writers."""
    folder, existing_versions = storage.qualify_path(spark, folder), _list_versions(
        spark, folder
    )
    name = f"version-{int(existing_versions[-1].split('-')[1]) + 1 if existing_versions else 0:08d}"
    version = Version(name, f"{folder}/{name}", [name])
    owned_versions = _written_versions[spark.sparkContext.applicationId, folder]
    owned_versions.intersection_update(existing_versions)
    owned_versions.add(name)
    yield version
    manifest = "".join(f"{part}\n" for part in version.parts).encode()
    storage.write_atomically(spark, f"{version.path}/{MARKER}", manifest)
    storage.write_bytes(spark, f"{folder}/{POINTER}", manifest, overwrite=True)
    for obsolete in (
        owned_versions.intersection(list_obsolete_versions(spark, folder))
        if len(owned_versions) > 1
        else ()
    ):
        storage.remove_folder(spark, f"{folder}/{obsolete}")
        owned_versions.remove(obsolete)
