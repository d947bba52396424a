"""CLI for the scheduled jobs: ``python -m fallowkeep MODE --export DIR --store DIR``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from typing import get_args

from fallowkeep.plans.cycle import Mode, RetentionCycle
from fallowkeep.plans.live import LiveRetention
from fallowkeep.policy import DEFAULT_POLICY, ActivityRule, NullRule
from fallowkeep.session import build_session
from fallowkeep.sources.database import Database
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Export


def main(argv: Sequence[str] | None = None) -> None:
    """Run one retention job, exiting with a non-zero status on any failure."""
    parser = argparse.ArgumentParser(
        prog="fallowkeep", description="Run one retention job."
    )
    parser.add_argument(
        "mode",
        choices=get_args(Mode),
        help="daily: sweep stale rows; backup: queue and archive dormant accounts; "
        "purge: delete one batch of them",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--export", help="folder of <table>.parquet; only read")
    source_group.add_argument(
        "--database", help="JDBC URL of the live database, which is changed"
    )
    parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )
    parser.add_argument(
        "--legal-holds",
        action="store_true",
        help="the database has a table legal_holds to honour",
    )
    parser.add_argument(
        "--store", required=True, help="folder for everything the jobs write"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the run's clock, like 2025-08-31T18:00:00 (default: now)",
    )
    parser.add_argument(
        "--activity",
        choices=get_args(ActivityRule),
        default=DEFAULT_POLICY.activity,
        help="the logon that shows an account to be idle; use latest if logons is an event log",
    )
    parser.add_argument(
        "--nulls",
        choices=get_args(NullRule),
        default=DEFAULT_POLICY.nulls,
        help="sql: a null in the money history blocks every purge; ignore: it protects nobody",
    )
    parser.add_argument(
        "--remove-retired",
        action="store_true",
        help="afterwards, remove the superseded files that this run wrote and print all others",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fallowkeep").setLevel(logging.INFO)
    spark = build_session()
    policy = replace(DEFAULT_POLICY, activity=args.activity, nulls=args.nulls)
    cycle = RetentionCycle(policy=policy)
    store = Store(spark, args.store)
    if args.export:
        export = Export(spark, args.export)
        cycle.run_on_export(args.mode, export, args.store, args.as_of)
    else:
        properties = json.loads(args.properties.read_text()) if args.properties else {}
        database = Database(spark, args.database, properties)
        LiveRetention(database, store, cycle, args.legal_holds).run(
            args.mode, args.as_of
        )
    if args.remove_retired:
        store.remove_retired()
        for file in store.retired_files():
            print(file)


if __name__ == "__main__":
    main()
