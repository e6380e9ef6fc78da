"""Run a job from the command line with `python -m barloom JOB DATA_DIR`, or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.jobs import discover_jobs
from barloom.session import get_local_session, get_submitted_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="barloom",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--out-dir",
        help="where a job that writes keeps its files, tables and stream checkpoints",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new path instead of showing it",
    )
    parser.add_argument(
        "--format", default="parquet", help="the format for --save (default: parquet)"
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine, with settings to suit",
    )
    args = parser.parse_args(argv)

    job, job_kwargs = jobs[args.job], {}
    if args.out_dir:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} writes no files of its own; use --save for its result"
            )
        job_kwargs["out_dir"] = args.out_dir

    spark = get_local_session(args.cores) if args.cores else get_submitted_session()
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.format(args.format).option("header", True).save(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    main()
