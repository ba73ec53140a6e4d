"""Run one corpus plan as a job: ``python -m weirflow.llm PLAN --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse

from weirflow.llm.plans import PLANS
from weirflow.session import build_session


def main() -> None:
    """Run the selected plan and write its result as Parquet."""
    summaries = "\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items())
    parser = argparse.ArgumentParser(
        epilog=summaries, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of the plans below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args()
    PLANS[args.plan](build_session(f"weirflow {args.plan}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
