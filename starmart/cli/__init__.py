"""CLI entry point. Run with ``python -m starmart COMMAND`` or through spark-submit."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from starmart.cli.arguments import build_parser
from starmart.errors import StarmartError
from starmart.runtime import build_session, cleanup_scratch, get_checkpoint_dir

log = logging.getLogger("starmart")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 on ``StarmartError``, such as a rejected publish or failed audit.

    If ``spark`` is not provided, create a session and clean up its scratch output on exit.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with _managed_session() if spark is None else nullcontext(spark) as session:
            args.run(session, args)
    except StarmartError as exc:
        log.error("%s", exc)
        return 1
    return 0


@contextmanager
def _managed_session() -> Iterator[SparkSession]:
    with build_session() as spark:
        log.info("Intermediate results go to %s", get_checkpoint_dir(spark))
        try:
            yield spark
        finally:
            cleanup_scratch(spark)
