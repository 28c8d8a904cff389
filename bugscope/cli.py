"""Command-line jobs, for ``spark-submit`` or ``python -m bugscope``.

    ingest  --exports PATH... --table PATH --quarantine PATH
            Parse raw export files (plain or bzip2 CSV) into a bug table
            partitioned by dataset and file; malformed lines go to the quarantine.
    profile --tables DIR --store PATH [--exports PATH... [--names FILE]]
            Profile every dataset of DIR/bug_rows.parquet into the metric
            store, replacing only those datasets. The lexicon and the labelled
            language samples are read from the same folder. With --exports, raw
            export files are profiled instead, with the name list in FILE, by
            default names.txt beside the first export.
    report  --store PATH --out PATH [--format parquet|json|csv]
            Merge the stored metrics into the global report.
"""

from __future__ import annotations

import argparse
import os


from bugscope.plans.ingest import ingest_lines
from bugscope.plans.language import trained_model
from bugscope.plans.profile import dataset_profile, profile_export_lines, read_store, write_profile
from bugscope.plans.report import build_report, publish_report, with_labels
from bugscope.session import build_session, fresh_dir
from bugscope.sources.exports import read_export_files
from bugscope.sources.tables import read_bug_rows, read_lexicon_text, read_name_lexicon


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bugscope")
    jobs = parser.add_subparsers(dest="job", required=True)
    ingest = jobs.add_parser("ingest")
    ingest.add_argument("--exports", nargs="+", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--quarantine", required=True)
    profile = jobs.add_parser("profile")
    profile.add_argument("--tables", required=True)
    profile.add_argument("--store", required=True)
    profile.add_argument("--exports", nargs="+")
    profile.add_argument("--names")
    report = jobs.add_parser("report")
    report.add_argument("--store", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)

    spark = build_session(os.environ.get("BUGSCOPE_MASTER"))
    if args.job == "ingest":
        lines = read_export_files(spark, args.exports)
        ingest_lines(spark, lines, args.table, args.quarantine, fresh_dir(spark, "ingest-staging"))
    elif args.job == "profile":
        model = trained_model(spark, args.tables)
        if args.exports:
            names = args.names or f"{os.path.dirname(args.exports[0]) or '.'}/names.txt"
            profile_export_lines(read_export_files(spark, args.exports), read_lexicon_text(spark, names), model, args.store)
            return
        write_profile(dataset_profile(read_bug_rows(spark, args.tables), read_name_lexicon(spark, args.tables), model),
                      args.store)
    else:
        publish_report(with_labels(build_report(read_store(spark, args.store))), args.out, args.format)


if __name__ == "__main__":
    main()
