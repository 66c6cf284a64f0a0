"""Command-line entry points for ``spark-submit``.

    spark-submit --py-files logloom.zip logloom/cli.py reduce -i REQUESTS -m METADATA -o OUTPUT [-f]
    spark-submit --py-files logloom.zip logloom/cli.py wordcount -i INPUT -o OUTPUT
    spark-submit --py-files logloom.zip logloom/cli.py catchup --requests R --metadata M --output O --completed C --start-day D [--delimited]

The session comes from the submitting environment; no cluster settings are
fixed here.
"""

import argparse

from pyspark.sql import SparkSession

from logloom.plans import daily, files, words


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom")
    sub = parser.add_subparsers(dest="job", required=True)

    reduce = sub.add_parser("reduce", help="reduce delimited request logs to per-consumer Parquet")
    reduce.add_argument("-i", "--requests", required=True, help="request-log files or folder")
    reduce.add_argument("-m", "--metadata", required=True, help="metadata-log files or folder")
    reduce.add_argument("-o", "--output", required=True, help="output folder")
    reduce.add_argument("-f", "--force", action="store_true", help="replace an existing output")
    reduce.add_argument("--max-count", type=int, default=10000)
    reduce.add_argument("--partitions", type=int, default=3000)

    count = sub.add_parser("wordcount", help="count words of text files")
    count.add_argument("-i", "--input", required=True, help="text files or folder")
    count.add_argument("-o", "--output", required=True, help="output folder (must not exist)")

    catchup = sub.add_parser("catchup", help="reduce every pending day of logs kept in log_day=... folders")
    catchup.add_argument("--requests", required=True)
    catchup.add_argument("--metadata", required=True)
    catchup.add_argument("--output", required=True, help="root of the per-day reduced output")
    catchup.add_argument("--completed", required=True, help="Parquet completion table")
    catchup.add_argument("--start-day", required=True)
    catchup.add_argument("--max-count", type=int, default=10000)
    catchup.add_argument("--delimited", action="store_true", help="the logs are raw delimited files, not Parquet")
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logloom {args.job}").getOrCreate()
    if args.job == "reduce":
        files.reduce_request_files(
            spark, args.requests, args.metadata, args.output, args.force,
            max_count=args.max_count, partitions=args.partitions,
        )
    elif args.job == "wordcount":
        words.word_count_job(spark, args.input, args.output)
    else:
        rest = args.output, args.completed, args.start_day, args.max_count
        if args.delimited:
            done = daily.reduce_pending_files(spark, args.requests, args.metadata, *rest)
        else:
            done = daily.reduce_pending(spark, spark.read.parquet(args.requests), spark.read.parquet(args.metadata), *rest)
        print("reduced days:", ", ".join(str(d) for d in done) or "none")


if __name__ == "__main__":
    main()
