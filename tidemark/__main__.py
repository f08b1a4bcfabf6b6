"""Run one catalogue job and write its result as Parquet.

Usage: python -m tidemark JOB DATA_DIR OUTPUT_DIR

JOB is a catalogue name such as ``bars_1min`` or ``price_change`` (see
``tidemark.plans.jobs``); DATA_DIR holds the stored tables as ``{name}.parquet``.
"""

from __future__ import annotations

import sys

from tidemark.plans import jobs
from tidemark.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    name, data_dir, output = argv
    job = getattr(jobs, f"{name}_job", None)
    if job is None:
        names = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))
        print(f"unknown job {name!r}; jobs: {', '.join(names)}", file=sys.stderr)
        return 2
    spark = build_session(f"tidemark-{name}")
    job(spark, data_dir).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
