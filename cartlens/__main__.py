"""Run one job from the command line.

    python -m cartlens <job> <data folder> [--out PATH] [--master local[8]]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from cartlens import jobs
from cartlens.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cartlens", description="Run a cartlens job over a data folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
