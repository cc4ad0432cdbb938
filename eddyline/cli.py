"""Command-line entry points for the jobs that run as standalone programs.

    python -m eddyline.cli word-count --input FOLDER --output PATH [--text]
    python -m eddyline.cli topic-running-total --servers HOST:PORT --topic wordfreq.main \\
        --offsets '{"0": 5, "1": 5, "2": 5}' --output-topic wordresu --checkpoint DIR
    python -m eddyline.cli run JOB --input FOLDER [--show N]

``run`` executes any job of :mod:`eddyline.plans` by name over a folder of tables.
"""

from __future__ import annotations

import argparse
import json
import sys

from eddyline.session import build_session


def _word_count(args) -> None:
    from eddyline.plans.lines import word_count_job

    spark = build_session(args.master)
    out = word_count_job(spark, args.input, args.output, text=args.text)
    print(f"{out.count()} words written to {args.output}")


def _topic_running_total(args) -> None:
    from eddyline.plans.streams import word_running_totals
    from eddyline.sources.topic import read_topic, write_topic
    from eddyline.streaming.replay import use_rocksdb_state

    spark = build_session(args.master)
    use_rocksdb_state(spark)
    offsets = {args.topic: {int(p): int(o) for p, o in json.loads(args.offsets).items()}}
    records = read_topic(spark, args.servers, topics=[args.topic], starting_offsets=offsets)
    totals = word_running_totals(records, args.topic, start_offsets=offsets)
    query = write_topic(totals, args.servers, args.output_topic, args.checkpoint, trigger=args.trigger)
    query.awaitTermination()


def _run(args) -> None:
    from eddyline.plans import registry

    spark = build_session(args.master)
    df = registry.JOBS[args.job](spark, args.input)
    df.show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eddyline")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("word-count", help="count words of document lines, write word-count lines")
    wc.add_argument("--input", required=True, help="folder holding text_lines.parquet (or text files with --text)")
    wc.add_argument("--text", action="store_true", help="read the input as plain text files, one line per row")
    wc.add_argument("--output", required=True, help="output folder (overwritten)")
    wc.set_defaults(func=_word_count)

    tr = sub.add_parser("topic-running-total", help="running word totals from a topic to a topic")
    tr.add_argument("--servers", required=True)
    tr.add_argument("--topic", default="wordfreq.main")
    tr.add_argument("--offsets", required=True, help='start offset per partition, e.g. {"0": 5}')
    tr.add_argument("--output-topic", default="wordresu")
    tr.add_argument("--checkpoint", required=True)
    tr.add_argument("--trigger", default="5 seconds", help="micro-batch and checkpoint interval")
    tr.set_defaults(func=_topic_running_total)

    run = sub.add_parser("run", help="run one job over a folder of tables and show its rows")
    run.add_argument("job")
    run.add_argument("--input", required=True)
    run.add_argument("--show", type=int, default=20)
    run.set_defaults(func=_run)

    args = parser.parse_args(argv)
    args.func(args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
