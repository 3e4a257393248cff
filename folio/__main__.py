"""Run one folio job over a folder of tables and write its result as Parquet.

    python -m folio list
    python -m folio run document_results --tables /data/tables --out /data/out/documents
    python -m folio run export_selection --tables /data/tables --out /data/out/law --set discipline=Law --set lo=0.8

The tables folder holds ``page_scores.parquet``, ``doc_metadata.parquet``,
``markdown_files.parquet``, ``pdf_files.parquet`` and ``score_batches.parquet``
(the ones a job reads). Streaming and ingest jobs keep their state under the
session's ``spark.checkpoint.dir``; pass ``--conf spark.checkpoint.dir=...``.
"""

from __future__ import annotations

import argparse
import inspect

from folio.plans import analysis_jobs, corpus_jobs, ingest_jobs, result_jobs, stream_jobs

JOB_MODULES = (result_jobs, analysis_jobs, corpus_jobs, ingest_jobs, stream_jobs)


def jobs() -> dict:
    """Public job functions taking (spark, tables), by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            names = list(params)
            optional = all(p.default is not inspect.Parameter.empty for p in list(params.values())[2:])
            if names[:2] == ["spark", "tables"] and optional:
                found[name] = fn
    return found


def parameters(job, settings: list[str]) -> dict:
    """Job parameters from ``name=value`` texts, each in the type of the parameter's default."""
    known = inspect.signature(job).parameters
    chosen = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(list(known)[2:]) or 'none'}")
        default = known[name].default
        # Whole-number defaults of real parameters, such as a least mean, accept decimals.
        chosen[name] = value if default is None or isinstance(default, str) else float(value) if "." in value else type(default)(value)
    return chosen


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="folio")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--mode", default="errorifexists")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    run.add_argument("--set", action="append", default=[], dest="settings", help="name=value parameter of the job, such as a filter")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    from folio.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, app_name=f"folio-{args.job}", conf=conf)
    job = registry[args.job]
    job(spark, args.tables, **parameters(job, args.settings)).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
