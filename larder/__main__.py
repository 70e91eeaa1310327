"""Run one batch job from the command line and write its result as Parquet.

    python -m larder <job> <data_dir> <out_path> [--master local[8]]
    python -m larder --list
"""

from __future__ import annotations

import argparse

from larder.plans import (
    cogroup_jobs, dish_graph, ingest_jobs, integrity, learning, menu_analytics, menu_feeds, restaurant, weather,
)
from larder.session import build_session

MODULES = (ingest_jobs, cogroup_jobs, restaurant, menu_analytics, menu_feeds, integrity, weather, dish_graph, learning)


def jobs() -> dict:
    """Public ``(spark, data_dir)`` jobs of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry or not (args.data_dir and args.out_path):
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(registry))}")
    spark = build_session(f"larder-{args.job}", master=args.master)
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)
    spark.stop()


if __name__ == "__main__":
    main()
