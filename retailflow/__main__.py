"""Run one job from the command line.

    python -m retailflow inventory.inventory_net --root /data/landed --out /data/out/net
    python -m retailflow streaming.inventory_net_stream --root /data/landed --show 20

The job is ``<module>.<function>``: a module of ``retailflow.plans`` (or
``streaming`` for the stream jobs) and a function taking ``(spark, root)``.
Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from retailflow.session import build_session


def _resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    packages = (["retailflow.streaming.jobs", "retailflow.streaming.carried"] if module == "streaming"
                else [f"retailflow.plans.{module}"])
    try:
        found = [getattr(importlib.import_module(package), function, None) for package in packages]
    except ModuleNotFoundError:
        raise SystemExit(f"no job module {module!r}") from None
    for job in found:
        if callable(job):
            return job
    raise SystemExit(f"no job {function!r} in {' or '.join(packages)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m retailflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function>, e.g. inventory.inventory_net")
    parser.add_argument("--root", required=True, help="folder holding the landed topic tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)

    job = _resolve(args.job)
    spark = build_session(f"retailflow {args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
