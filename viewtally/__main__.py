"""Command line: run one job over a data folder and show or store its result.

    python -m viewtally top_shows_from_log /data/in
    python -m viewtally scheduled_refresh /data/in --output /data/out/top_shows --format parquet
    python -m viewtally csv_to_tables /landing/today /landing/fallback
"""

from __future__ import annotations

import argparse
import sys

from viewtally.plans import audience, catalog, cleaning, csv_jobs, engagement, jobs, layers, refresh, summaries
from viewtally.session import OUTPUT_DIR_CONF, build_session

JOB_MODULES = (cleaning, audience, engagement, summaries, catalog, jobs, csv_jobs, layers, refresh)


def job_names() -> dict:
    """Every public ``(spark, data_dir)`` or ``(spark, folders)`` function of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] in (("spark", "data_dir"), ("spark", "folders")):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = job_names()
    parser = argparse.ArgumentParser(prog="viewtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folders", nargs="+", help="folder holding view_log.parquet, summary_shards.parquet, shows.parquet; "
                        "for csv_ jobs, folders of exported CSV files, of which the first that exists is read")
    parser.add_argument("--output", help="store the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--jobs-output-dir", help="root for the files and tables jobs publish")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)
    job = available[args.job]
    takes_folders = job.__code__.co_varnames[1] == "folders"
    if len(args.folders) > 1 and not takes_folders:
        parser.error(f"{args.job} reads one folder")
    conf = {OUTPUT_DIR_CONF: args.jobs_output_dir} if args.jobs_output_dir else {}
    spark = build_session("viewtally-" + args.job, conf=conf)
    result = job(spark, args.folders if takes_folders else args.folders[0])
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
