"""Command line: list jobs, run a batch job, load generated records, or start a stream.

    python -m eventloom list
    python -m eventloom run trending_hashtags_sliding /data/tables --show 20
    python -m eventloom run busiest_readers /data/tables --out /data/reports/busiest
    python -m eventloom run filter_keywords /data/tables --param keywords=metro,greve
    python -m eventloom stream directory-word-count --folder /landing --output /out --checkpoint /cp
    python -m eventloom stream trending-hashtags --folder /posts --output /out --checkpoint /cp --keywords metro,greve
    python -m eventloom stream sentiment --folder /posts --lexicons /lexicons.parquet --output /out --checkpoint /cp
    python -m eventloom load-history validation_history --years 2023 2025 --rows 1000000
    python -m eventloom load-validations validations --checkpoint /cp
"""

from __future__ import annotations

import argparse
import sys

STREAMS = ("directory-word-count", "cumulative-word-count", "trending-hashtags", "sentiment")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _parameter(text: str, job) -> tuple[str, object]:
    """NAME=VALUE; parameters whose default is a list or tuple always take a list."""
    import inspect

    name, sep, raw = text.partition("=")
    if not name or not sep:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    default = inspect.signature(job).parameters.get(name)
    as_list = "," in raw or (default is not None and isinstance(default.default, (list, tuple)))
    value = [_value(v) for v in raw.split(",") if v] if as_list else _value(raw)
    return name, value


def _started(spark, args):
    """The stream that ``args`` ask for, started."""
    from eventloom.operators import hashtags, sentiment
    from eventloom.sources import schemas
    from eventloom.streaming import events, words

    where = {"output": args.output, "checkpoint": args.checkpoint, "available_now": args.once}
    if args.job == "directory-word-count":
        return words.directory_word_count(spark, args.folder, **where)
    if args.job == "cumulative-word-count":
        return words.cumulative_word_count(spark, args.folder, **where)
    posts = events.read_landed(spark, args.folder, schemas.POSTS)
    if args.keywords:
        posts = hashtags.filter_keywords(posts, args.keywords.split(","))
    if args.job == "trending-hashtags":
        return events.trending_hashtags_stream(posts, **where)
    lexicon = sentiment.collect_lexicon(spark.read.schema(schemas.LEXICONS).parquet(args.lexicons))
    scored = sentiment.opinionated_posts(posts, lexicon, keep=("post_id", "received_at"))
    return events.write_text_batches(scored, args.output, args.checkpoint, available_now=args.once)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="eventloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter; numbers are parsed, commas make a list (repeatable)")
    stream = sub.add_parser("stream", help="start a streaming job and wait for it")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--folder", required=True, help="watched folder: text files, or Parquet files of posts")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--keywords", help="follow only posts with one of these words, separated by commas")
    stream.add_argument("--lexicons", help="Parquet table of word lists; the sentiment job needs it")
    stream.add_argument("--once", action="store_true", help="end once all files that are there have been read")
    stream.add_argument("--master")
    history = sub.add_parser("load-history", help="append generated validation history to a table")
    history.add_argument("table")
    history.add_argument("--years", type=int, nargs=2, required=True, metavar=("FIRST", "END"), help="the END year is left out")
    history.add_argument("--rows", type=int, required=True)
    history.add_argument("--master")
    paced = sub.add_parser("load-validations", help="append a batch of generated validations to a table every second")
    paced.add_argument("table")
    paced.add_argument("--checkpoint", required=True)
    paced.add_argument("--seed", type=int, default=42)
    paced.add_argument("--rows-per-batch", type=int, default=1000)
    paced.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.job == "sentiment" and not args.lexicons:
        parser.error("the sentiment job needs --lexicons")

    from eventloom.plans.registry import describe, query_functions

    if args.command == "list":
        for name, text in describe().items():
            print(f"{name:34s} {text}")
        return 0

    from eventloom.session import build_session

    spark = build_session(args.master)
    if args.command == "run":
        jobs = query_functions()
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'python -m eventloom list'", file=sys.stderr)
            return 2
        job = jobs[args.job]
        result = job(spark, args.data_dir, **dict(_parameter(p, job) for p in args.param))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show or not args.out:
            result.show(args.show or 20, truncate=False)
        return 0

    if args.command == "load-history":
        from eventloom.plans.generate import bulk_validation_history_load

        bulk_validation_history_load(spark, args.table, *args.years, args.rows)
    elif args.command == "load-validations":
        from eventloom.sinks.tables import hive_enabled
        from eventloom.streaming.ingest import paced_validation_ingest

        paced_validation_ingest(spark, args.table, args.checkpoint, args.seed, args.rows_per_batch,
                                hive_format=hive_enabled(spark)).awaitTermination()
    else:
        _started(spark, args).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
