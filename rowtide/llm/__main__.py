"""Run one corpus plan from the command line and store its result."""

import argparse
from collections.abc import Sequence

from rowtide.llm import plans
from rowtide.session import build_session
from rowtide.sources.results import replace_result

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.languages,
        plans.quality,
        plans.licenses,
        plans.near_duplicates,
        plans.repeated_spans,
        plans.repeated_lines,
        plans.contamination,
        plans.source_mix,
        plans.token_round_trip,
        plans.web_archive_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    parser = argparse.ArgumentParser("rowtide.llm", description=__doc__)
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument(
        "--target", required=True, help="the Parquet folder of the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"rowtide {args.plan}")
    replace_result(PLANS[args.plan](spark, args.data_dir), args.target).show(
        truncate=60
    )


if __name__ == "__main__":
    main()
