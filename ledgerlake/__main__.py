"""Command line: refresh the warehouse from delivered feed files.

    python -m ledgerlake refresh --landing <folder of CSV files> --warehouse <folder>
    python -m ledgerlake bronze|silver|gold --landing ... --warehouse ...

Spark settings (master, memory, spark.checkpoint.dir) come from spark-submit or
the environment as usual.
"""

from __future__ import annotations

import argparse

from ledgerlake.plans import warehouse
from ledgerlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("layer", choices=["refresh", "bronze", "silver", "gold"])
    parser.add_argument("--landing", help="folder of delivered feed CSV files (refresh, bronze)")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ledgerlake-{args.layer}")
    wh = warehouse.Warehouse(spark, args.warehouse)
    if args.layer in ("refresh", "bronze") and not args.landing:
        parser.error("--landing is required for refresh and bronze")
    if args.layer == "refresh":
        result = warehouse.full_refresh(wh, args.landing)
    elif args.layer == "bronze":
        result = warehouse.refresh_bronze(wh, args.landing)
    elif args.layer == "silver":
        result = warehouse.refresh_silver(wh)
    else:
        result = warehouse.refresh_gold(wh)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
