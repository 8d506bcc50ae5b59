"""Run one job from the command line.

    python -m pricetide refresh_prices /data/landed --run_date 2026-11-25 --selector '[77, 100]' --out_dir /data/out

Parameter values are read as JSON when they parse (numbers, lists, "all"
quoted or not), otherwise as text. Prints the number of rows the job returns,
or the rows themselves with --show N.
"""

from __future__ import annotations

import argparse
import json

from pricetide import jobs
from pricetide.session import builder


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="pricetide", description=__doc__.splitlines()[0])
    ap.add_argument("job", help="job name, e.g. price_snapshot, refresh_prices, backfill_price_history")
    ap.add_argument("base_dir", help="folder holding the landed tables")
    ap.add_argument("--show", type=int, default=0, help="print this many result rows")
    ap.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args, rest = ap.parse_known_args(argv)
    params = {}
    for key, val in zip(rest[::2], rest[1::2]):
        params[key.lstrip("-")] = _value(val)
    fn = getattr(jobs, args.job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {args.job!r}")
    spark = builder(app_name=f"pricetide-{args.job}", master=args.master).getOrCreate()
    df = fn(spark, args.base_dir, **params)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {df.count()} rows")


if __name__ == "__main__":
    main()
