"""Command line for the main jobs (use with spark-submit or python -m panelrank).

    python -m panelrank gather   --data DIR --out DIR
    python -m panelrank train    --data DIR --out DIR --model return|eps
                                 [--params DIR/settings] [--bootstrap] [--forest-replicates N]
    python -m panelrank snapshot --data DIR --out DIR [--date YYYYMMDD]
    python -m panelrank score    --data DIR --out DIR --return-model DIR --eps-model DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelrank.operators.inspect import parse_as_of


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="panelrank")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("gather", "train", "snapshot", "score"):
        s = sub.add_parser(name)
        s.add_argument("--data", required=True, help="folder holding the input tables")
        s.add_argument("--out", required=True, help="output folder (shared by all executors)")
        if name == "train":
            s.add_argument("--model", choices=["return", "eps"], default="return")
            s.add_argument("--params", help="saved settings to reuse instead of tuning")
            s.add_argument("--bootstrap", action="store_true")
            s.add_argument("--forest-replicates", type=int, default=None)
        if name == "snapshot":
            s.add_argument("--date", help="as-of date YYYYMMDD (default today)")
        if name == "score":
            s.add_argument("--return-model", required=True)
            s.add_argument("--eps-model", required=True)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"panelrank-{args.command}").getOrCreate()

    if args.command == "gather":
        from panelrank.plans.history import gather_history

        gather_history(spark, args.data, f"{args.out}/raw_extract", f"{args.out}/clean_panel")
    elif args.command == "train":
        from panelrank.plans import models

        spec = models.RETURN_MODEL if args.model == "return" else models.EPS_MODEL
        models.train_model(
            spark, args.data, spec, args.out, None, args.params, args.bootstrap,
            forest_replicates=args.forest_replicates,
        )
    elif args.command == "snapshot":
        from panelrank.plans.linear_jobs import snapshot_job

        snapshot_job(spark, args.data, parse_as_of(args.date), out=f"{args.out}/snapshot")
    elif args.command == "score":
        from panelrank.plans.models import score_snapshot

        score_snapshot(spark, args.data, args.return_model, args.eps_model, out=f"{args.out}/scored_snapshot")


if __name__ == "__main__":
    main()
