"""Command-line entry: run a batch job over a table folder, or start a streaming service.

    spark-submit -m tallyflow.cli job message_window_counts --data-dir s3://bucket/tables --out s3://bucket/out
    python -m tallyflow.cli message-window-counts --brokers b1:9092 --topic messages --group counts \\
        --checkpoint-dir hdfs:///ckpt/counts --quarantine hdfs:///quarantine/messages

Streaming services run until stopped and resume from their checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tallyflow.plans import messages, readings, streams, temperatures, text

def _jobs() -> dict:
    """Public plan functions taking exactly ``(spark, data_dir)`` (other parameters optional)."""
    found = {}
    for module in (messages, readings, temperatures, text, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2:
                found[name] = fn
    return found


BATCH_JOBS = _jobs()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyflow")
    sub = p.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run a batch job and write its result as parquet")
    job.add_argument("name", choices=sorted(BATCH_JOBS))
    job.add_argument("--data-dir", required=True)
    job.add_argument("--out", required=True)

    mw = sub.add_parser("message-window-counts", help="2-second windowed message counts from a topic")
    for flag in ("--brokers", "--topic", "--group", "--checkpoint-dir", "--quarantine"):
        mw.add_argument(flag, required=True)

    land = sub.add_parser("land-topic", help="land a topic as a folder table, each record once")
    for flag in ("--brokers", "--topic", "--table", "--checkpoint"):
        land.add_argument(flag, required=True)

    ni = sub.add_parser("name-inactivity", help="per-name counts after 60 s of silence, from a topic")
    for flag in ("--brokers", "--topic", "--out-dir"):
        ni.add_argument(flag, required=True)

    pr = sub.add_parser("print-topic", help="print every record value of a topic")
    for flag in ("--brokers", "--topic", "--checkpoint"):
        pr.add_argument(flag, required=True)

    rf = sub.add_parser("reformat-topic", help="temperature lines from one topic to text messages on another")
    for flag in ("--brokers", "--input", "--output", "--checkpoint-dir", "--quarantine"):
        rf.add_argument(flag, required=True)

    for topic_reader in (mw, land, ni, pr, rf):
        topic_reader.add_argument("--start", choices=["earliest", "latest"], default="earliest", help="where a first run begins")

    tw = sub.add_parser("socket-top-words", help="the ten most frequent words of each minute of a socket, as it closes")
    tw.add_argument("--host", required=True)
    tw.add_argument("--port", type=int, required=True)
    tw.add_argument("--out-dir", required=True)

    sw = sub.add_parser("socket-word-count", help="running token counts of lines typed into a socket")
    sw.add_argument("--host", required=True)
    sw.add_argument("--port", type=int, required=True)
    sw.add_argument("--out-dir", required=True)

    wc = sub.add_parser("socket-window-count", help="token counts of lines typed into a socket, per sliding window")
    wc.add_argument("--host", required=True)
    wc.add_argument("--port", type=int, required=True)
    wc.add_argument("--out-dir", required=True)
    wc.add_argument("--separator", default=r"\s", help="regular expression between tokens")
    wc.add_argument("--size", default="2 seconds")
    wc.add_argument("--slide", default="1 second")

    cw = sub.add_parser("socket-count-window", help="a row each time a token of a socket completes a number of occurrences")
    cw.add_argument("--host", required=True)
    cw.add_argument("--port", type=int, required=True)
    cw.add_argument("--out-dir", required=True)
    cw.add_argument("--size", type=int, default=10)

    ing = sub.add_parser("ingest-readings", help="ingest reading files landing in a folder")
    for flag in ("--folder", "--table", "--quarantine", "--checkpoint-dir"):
        ing.add_argument(flag, required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyflow {args.command}").getOrCreate()
    from tallyflow.sources.topic import read_topic
    from tallyflow.streaming import jobs

    if args.command == "job":
        BATCH_JOBS[args.name](spark, args.data_dir).write.mode("error").parquet(args.out)
        return
    if args.command == "message-window-counts":
        queries = jobs.run_message_window_counts(
            spark, args.brokers, args.topic, args.group, args.checkpoint_dir, args.quarantine, args.start
        )
    elif args.command == "land-topic":
        queries = (jobs.land_topic(read_topic(spark, args.brokers, args.topic, args.start), args.table, args.checkpoint),)
    elif args.command == "name-inactivity":
        queries = (jobs.name_inactivity_stream(read_topic(spark, args.brokers, args.topic, args.start), args.out_dir).start(),)
    elif args.command == "print-topic":
        queries = (jobs.print_topic(read_topic(spark, args.brokers, args.topic, args.start), args.checkpoint).start(),)
    elif args.command == "reformat-topic":
        queries = jobs.run_reformat_topic(
            spark, args.brokers, args.input, args.output, args.checkpoint_dir, args.quarantine, args.start
        )
    elif args.command == "socket-top-words":
        from tallyflow.sources.socket import read_socket

        lines = read_socket(spark, args.host, args.port)
        queries = (jobs.top_words_stream(lines, f"{args.out_dir}/out", f"{args.out_dir}/checkpoint").start(),)
    elif args.command == "socket-word-count":
        from tallyflow.sources.socket import read_socket

        lines = jobs.with_arrival_order(read_socket(spark, args.host, args.port))
        queries = (jobs.running_word_counts(lines, args.out_dir).start(),)
    elif args.command == "socket-count-window":
        from tallyflow.operators.tokens import SPACE, explode_tokens
        from tallyflow.sources.socket import read_socket

        lines = jobs.with_arrival_order(read_socket(spark, args.host, args.port))
        tokens = explode_tokens(lines, SPACE, drop_empty=True)
        queries = (jobs.count_window_sums(tokens, args.out_dir, args.size).start(),)
    elif args.command == "socket-window-count":
        from tallyflow.sources.socket import read_socket

        lines = read_socket(spark, args.host, args.port)
        queries = (jobs.window_token_counts(lines, args.separator, args.size, args.slide, args.out_dir).start(),)
    else:
        from tallyflow.sources.files import stream_line_files

        good, bad = jobs.ingest_readings(
            stream_line_files(spark, args.folder), args.table, args.quarantine, args.checkpoint_dir
        )
        queries = (good.start(), bad.start())
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
