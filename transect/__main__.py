"""Run one survey job from the command line (also works under ``spark-submit``).

    python -m transect list
    python -m transect collection_report /data/survey-2019 --show 19
    python -m transect build_survey_table /data/survey-2019 --write /data/published/survey
    python -m transect survey_changes /data/survey-2019-v2 --previous /data/survey-2019
    python -m transect scan_photo_exif /data/photos --write /data/survey-2019/photo_scan

``--write`` saves the result as Parquet in a new committed folder under the given path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from transect import jobs
from transect.sources.snapshots import WORK_DIR_CONF, save_snapshot


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transect", description="Run a field-survey job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?",
                        help="folder holding the survey's Parquet tables (for read_field_export_csv the CSV "
                             "export, for scan_photo_exif the photo folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="save the result as Parquet under this folder")
    parser.add_argument("--work-dir", help="shared folder for staged tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--previous", help="folder of the earlier export, for jobs that compare two builds "
                             "(default: the previous_... tables of the folder)")
    args = parser.parse_args(argv)

    table = available_jobs()
    if args.job == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(table))}")

    spark = SparkSession.builder.appName(f"transect-{args.job}").getOrCreate()
    if args.work_dir:
        spark.conf.set(WORK_DIR_CONF, args.work_dir)
    job = table[args.job]
    if "previous" in inspect.signature(job).parameters:
        result = job(spark, args.folder, args.previous)
    else:
        result = job(spark, args.folder)
    if args.write:
        print(save_snapshot(result, args.write))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
