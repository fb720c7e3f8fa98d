"""Report profiles.

The plain report and the dashboards compute the same monthly table with two
differences, each an independent option:

* ``repeat_lines``: ``"all"`` counts every repeat line's value;
  ``"first_per_day"`` counts only the first line (in file order) per employee,
  shop and day, as the dashboards do.
* ``undated``: ``"drop"`` leaves lines without a valid date out of the monthly
  rows; ``"bucket"`` gathers them in one extra month labelled ``NaT``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    repeat_lines: str = "all"
    undated: str = "drop"

    def __post_init__(self) -> None:
        if self.repeat_lines not in ("all", "first_per_day"):
            raise ValueError(f"repeat_lines must be 'all' or 'first_per_day', not {self.repeat_lines!r}")
        if self.undated not in ("drop", "bucket"):
            raise ValueError(f"undated must be 'drop' or 'bucket', not {self.undated!r}")


REPORT = Profile("report", repeat_lines="all", undated="drop")
DASHBOARD = Profile("dashboard", repeat_lines="first_per_day", undated="bucket")


def resolve(profile: Profile | str | None) -> Profile:
    """Accept a Profile or its name ('report', the default, or 'dashboard')."""
    if profile is None:
        return REPORT
    if isinstance(profile, Profile):
        return profile
    by_name = {REPORT.name: REPORT, DASHBOARD.name: DASHBOARD}
    if profile not in by_name:
        raise ValueError(f"unknown profile {profile!r}; use 'report' or 'dashboard'")
    return by_name[profile]
