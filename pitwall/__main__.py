"""Run one job from the command line.

    python -m pitwall list
    python -m pitwall <job> <folder> [--out PATH [--json]] [--param name=value ...] [--show N]

Without --out the first rows are shown; with it the result is written as
Parquet (replaced whole); jobs that build a base write it there.  Parameters are passed to the job by name.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitwall.plans import accounts, base, comparisons, loads, lookups, qualifying, quality, registration, reports, uploads, views


def jobs() -> dict:
    out = {}
    for mod in (loads, views, reports, lookups, quality, qualifying, accounts, uploads, registration, comparisons):
        for name, fn in vars(mod).items():
            if callable(fn) and hasattr(fn, "build"):
                out[name] = fn
    out["build_base"] = base.build_base
    out["load_source_files"] = base.load_source_files
    return out


def parameters(job, given: list[str]) -> dict:
    """`name=value` texts as arguments of the job; numbers where its default is one."""
    known = inspect.signature(job).parameters
    values = dict(text.split("=", 1) for text in given)
    return {k: type(known[k].default)(v) if k in known and isinstance(known[k].default, (int, float)) else v
            for k, v in values.items()}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="pitwall")
    p.add_argument("job")
    p.add_argument("folder", nargs="?")
    p.add_argument("--out")
    p.add_argument("--json", action="store_true", help="write --out as JSON, one object a row, instead of Parquet")
    p.add_argument("--param", action="append", default=[])
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    table = jobs()
    if a.job == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if a.job not in table or not a.folder:
        p.error("unknown job or missing folder; try: python -m pitwall list")
    from pitwall.session import build_session

    spark = build_session(app=f"pitwall-{a.job}")
    job = table[a.job]
    params = parameters(job, a.param)
    writes = "out" in inspect.signature(job).parameters  # the job writes its tables itself
    if a.out and writes:
        params["out"] = a.out
    df = job(spark, a.folder, **params)
    if a.out and not writes:
        (reports.write_document if a.json else loads.write_table)(df, a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
