"""Run a job by name: ``python -m keyledger JOB --tables DIR`` or with explicit log folders.

Examples::

    python -m keyledger enrich --locations LOG_DIR --names LOG_DIR --output OUT_DIR
    python -m keyledger monitor --locations LOG_DIR --names LOG_DIR --output OUT_DIR
    python -m keyledger enrich-live --locations LOG_DIR --names LOG_DIR --output OUT_DIR
    python -m keyledger quarantine --locations LOG_DIR --output OUT_DIR
    python -m keyledger publish --tables TABLES_DIR --output OUT_DIR
    python -m keyledger ingest --lines TABLE --base N --names LOG_DIR --output REJECTS_DIR
    python -m keyledger ingest --files TEXT_DIR --base N --names LOG_DIR --output REJECTS_DIR
    python -m keyledger extend --tables TABLES_DIR --names LOG_DIR --locations LOG_DIR --output OUT_DIR
    python -m keyledger unify --names LOG_DIR --locations LOG_DIR --output OUT_DIR
    python -m keyledger purge --names LOG_DIR --locations LOG_DIR --output OUT_DIR
    python -m keyledger board --names LOG_DIR --locations LOG_DIR --output OUT_DIR
    python -m keyledger table JOB_NAME --tables TABLES_DIR --output OUT_DIR

Streaming jobs resume from ``OUT_DIR/checkpoint`` when run again with the same output.
"""

from __future__ import annotations

import argparse
import datetime as dt
import time

from keyledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyledger")
    parser.add_argument("job", choices=[
        "enrich", "enrich-live", "monitor", "quarantine", "publish", "ingest", "extend", "unify", "purge", "board", "table"])
    parser.add_argument("name", nargs="?", help="job name for 'table', e.g. latest_table")
    parser.add_argument("--locations", help="location log folder")
    parser.add_argument("--names", help="name log folder")
    parser.add_argument("--tables", help="folder of Parquet tables, for 'table'")
    parser.add_argument("--lines", help="Parquet table of line_id, line for 'ingest'")
    parser.add_argument("--files", help="folder of key:value text files for 'ingest'")
    parser.add_argument("--base", type=int, default=0, help="number the ingested records after this seq")
    parser.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    parser.add_argument("--continuous", action="store_true", help="keep streaming jobs running")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    trigger = {"processingTime": "10 seconds"} if args.continuous else None

    if args.job == "enrich":
        from keyledger.plans.enrich import run_enrich_locations

        run_enrich_locations(spark, args.locations, args.names, args.output)
    elif args.job == "enrich-live":
        from keyledger.plans.live import run_enrich_locations_live

        run_enrich_locations_live(spark, args.locations, args.names, args.output, trigger=trigger)
    elif args.job == "monitor":
        from keyledger.plans.live import run_monitor_locations

        result = run_monitor_locations(spark, args.locations, args.names, args.output, trigger=trigger)
        result.where("kind = 'user'").select("line").write.mode("append").text(
            f"{args.output}/user_dump/run={int(time.time() * 1000)}")  # every run leaves a dump of its own
    elif args.job == "quarantine":
        from keyledger.plans.quality import run_quarantine

        run_quarantine(spark, args.locations, args.output)
    elif args.job == "publish":
        from keyledger.plans.feeds import run_publish_feeds
        from keyledger.sources.logs import read_table

        run_publish_feeds(spark, read_table(spark, args.tables, "user_roster"),
                          read_table(spark, args.tables, "position_snapshots"), args.output)
    elif args.job == "ingest":
        from keyledger.plans.feeds import run_ingest_console_updates, run_load_update_files

        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        if args.files:
            run_load_update_files(spark, args.files, args.names, args.output, now, args.base)
        else:
            lines = spark.read.parquet(args.lines).select("line_id", "line")
            run_ingest_console_updates(spark, lines, args.names, args.output, now, args.base)
    elif args.job == "extend":
        from keyledger.plans.feeds import run_extend_logs
        from keyledger.sources.logs import read_table

        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        run_extend_logs(spark, read_table(spark, args.tables, "console_lines"), read_table(spark, args.tables, "position_snapshots"),
                        args.names, args.locations, args.output, now)
    elif args.job == "unify":
        from keyledger.plans.upkeep import run_unify_user_keys

        run_unify_user_keys(spark, args.names, args.locations, args.output)
    elif args.job == "purge":
        from keyledger.plans.upkeep import run_purge_deleted_users

        run_purge_deleted_users(spark, args.names, args.locations, args.output)
    elif args.job == "board":
        from keyledger.plans.live import run_live_user_board

        board = run_live_user_board(spark, args.locations, args.names, args.output, trigger=trigger)
        board.write.parquet(f"{args.output}/board/run={int(time.time() * 1000)}")  # the board as it stands, run by run
    elif args.job == "table":
        from keyledger.plans import enrich, feeds, live, positions, quality, tables, upkeep

        for mod in (enrich, feeds, live, positions, quality, tables, upkeep):
            fn = getattr(mod, args.name or "", None)
            if callable(fn):
                fn(spark, args.tables).write.parquet(args.output)
                break
        else:
            raise SystemExit(f"unknown job {args.name!r}")
    if args.continuous:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
