"""Command line: run one job over a folder of tables.

    spark-submit --master yarn -m loanrisk <job> <tables-folder> [--out FOLDER] [--show N]
    python -m loanrisk default_rate_by_job /data/warehouse/2025-06-30 --show 20

The result is written as Parquet to ``--out`` (a new folder) when given, otherwise shown.
Jobs that write their own tables (intake, landing, change merge, scoring,
streaming) also keep those under the session's working folder.
"""

from __future__ import annotations

import argparse
import sys

from loanrisk.plans import analysis, customers, intake, landing, model, mutations, portfolio, refresh
from loanrisk.plans import rule_score
from loanrisk.session import build_session
from loanrisk.streaming import jobs as streaming_jobs

MODULES = (analysis, customers, intake, landing, model, mutations, portfolio, refresh, rule_score,
           streaming_jobs)


def jobs() -> dict:
    """Public job functions by name: those taking (spark, folder) first."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "folder")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="loanrisk", description="Run a loanrisk job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"loanrisk-{args.job}")
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
