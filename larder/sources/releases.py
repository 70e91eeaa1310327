"""Releases: several outputs published together under one number.

A reader opens a release and gets all of its outputs, never a missing, half-written or mixed set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from larder.sources.versions import commit, latest, new_folder


def releases(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder of each release under ``base``, by number; the last one is current."""
    return {int(number): f"{base}/{folder}" for number, folder in sorted(latest(spark, base)[1].items(), key=lambda r: int(r[0]))}


def release_folder(spark: SparkSession, base: str, number: int | None = None) -> str:
    """The folder of release ``number``, or of the current one."""
    known = releases(spark, base)
    if not known or (number is not None and number not in known):
        raise LookupError(f"no release {'' if number is None else number} in {base}")
    return known[max(known) if number is None else number]


def publish_release(spark: SparkSession, base: str, number: int, write: Callable[[str], object]) -> None:
    """Have ``write`` put all outputs into a new folder, then make that folder release ``number``.

    If ``write`` fails, or the run stops, readers keep the releases they had. Publishing a number again
    replaces that release."""
    version, known = latest(spark, base)
    folder = new_folder(base)
    write(folder)
    commit(spark, base, version + 1, {**known, str(number): folder.removeprefix(f"{base}/")})


def replace_outputs(spark: SparkSession, base: str, write: Callable[[str], object]) -> str:
    """Publish what ``write`` makes as the next release, so that it replaces the outputs before. Returns its folder."""
    publish_release(spark, base, max(releases(spark, base), default=0) + 1, write)
    return release_folder(spark, base)
