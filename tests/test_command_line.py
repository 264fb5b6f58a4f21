"""The command line lists every job with its purpose and takes a selection for the dashboard."""

from __future__ import annotations

import pytest

from turnstile.__main__ import _parser, main, selection
from turnstile.operators.selection import STANDARD_SELECTION, Selection
from turnstile.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert sorted(line.split()[0] for line in lines) == sorted(JOBS)
    assert all(len(line.split()) > 1 for line in lines)


def test_options_change_the_standard_selection():
    args = _parser().parse_args(["attendance_dashboard", "data", "--years", "2015", "2016", "--home-teams", "Owls", "Red Foxes", "--in-season"])
    assert selection(args) == Selection(years=(2015, 2016), game_types=STANDARD_SELECTION.game_types,
                                        home_teams=["Owls", "Red Foxes"], include_offseason=False)
    assert selection(_parser().parse_args(["attendance_dashboard", "data"])) == STANDARD_SELECTION


    args = _parser().parse_args(["selection_options", "data", "--states", "--cities", "Alton"])
    assert selection(args) == Selection(years=STANDARD_SELECTION.years, game_types=STANDARD_SELECTION.game_types, cities=["Alton"])


@pytest.mark.parametrize("wrong", [["key_metrics", "data", "--years", "2015", "2016"], ["selection_options", "data", "--grain", "daily"],
                                   ["attendance_dashboard", "data", "--clean", "x"]])
def test_options_of_other_jobs_are_refused(wrong):
    with pytest.raises(SystemExit):
        main(wrong)
