"""Command line: `python -m turnstile JOB DATA_FOLDER [--rows N]` shows a job's result; `--list` lists jobs.

`attendance_dashboard` and `selection_options` also take a selection, for example
`--years 2015 2018 --home-teams Owls Bears --in-season`. A list option without values
leaves that selector open.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from turnstile.operators.selection import STANDARD_SELECTION, Selection
from turnstile.plans.analysis_jobs import FOUR_STATES, attendance_dashboard, selection_options
from turnstile.plans.catalog import JOBS
from turnstile.session import build_session

# Jobs that take a selection, with the one they use otherwise.
SELECTIONS = {attendance_dashboard.__name__: STANDARD_SELECTION, selection_options.__name__: FOUR_STATES}
VALUE_LISTS = ("game_types", "home_teams", "away_teams", "cities", "states", "arenas")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnstile", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder with game_attendance, media_articles, search_interest")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    chosen = parser.add_argument_group("selection", "for the jobs named above; what is not given stays as the job has it")
    chosen.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"), help="year range, both included")
    for name in VALUE_LISTS:
        chosen.add_argument(f"--{name.replace('_', '-')}", nargs="*", metavar="VALUE")
    chosen.add_argument("--in-season", action="store_true", help="leave out the offseason months")
    chosen.add_argument("--grain", choices=("daily", "monthly", "yearly"), help="steps of the dashboard's attendance trend")
    chosen.add_argument("--clean", metavar="FOLDER", help="where selection_options keeps the clean games: written once, read from then on")
    return parser


def selection(args: argparse.Namespace) -> Selection:
    """The job's own selection with what the command line changes."""
    usual = SELECTIONS.get(args.job, STANDARD_SELECTION)
    lists = {name: getattr(args, name) or None for name in VALUE_LISTS if getattr(args, name) is not None}
    picked = replace(usual, **lists, years=tuple(args.years or usual.years))
    return picked.in_season() if args.in_season else picked


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    picked, options = selection(args), {}
    if args.job in SELECTIONS:
        options["selection"] = picked
    elif picked != STANDARD_SELECTION:
        parser.error(f"{args.job} takes no selection")
    for name, job in (("grain", attendance_dashboard), ("clean", selection_options)):
        if getattr(args, name):
            if args.job != job.__name__:
                parser.error(f"--{name} is for {job.__name__}")
            options[name] = getattr(args, name)
    result = JOBS[args.job](build_session(), args.folder, **options)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
