"""A long-lived dashboard session that refreshes as runs are published to a lake."""

from malthouse.dashboard.page import Page, RunView
from malthouse.dashboard.panels import ALL_COUNTRIES
from malthouse.plans.lake import Lake


class DashboardSession:
    """Serves pages from the latest published run, caching its gold data across all panels and selections.

    Every view checks the run reports, so publishing, rebuilding or withdrawing a run takes effect on the next view.
    Use it as a context manager so that the cached gold data is unpersisted on exit.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._build: dict[str, int] = {}
        self._shown: RunView | None = None

    def __enter__(self) -> "DashboardSession":
        return self

    def __exit__(self, *error: object) -> None:
        self._load({})

    def shown(self) -> RunView | None:
        """Return the run to display, reloading if the latest build changed, or None if no run is published."""
        latest_build = self._lake.latest_build()
        if latest_build != self._build:
            self._load(latest_build)
        return self._shown

    def view(self, selection: str | None = ALL_COUNTRIES) -> Page | None:
        """Return the page for a country filter selection, or None if no run is published."""
        run_view = self.shown()
        return run_view and run_view.page(selection)

    def _load(self, build: dict[str, int]) -> None:
        if self._shown:
            self._shown.gold.unpersist()
        self._build, self._shown = {}, None
        for run_id, build_number in build.items():
            gold = self._lake.gold(build).read().persist()
            self._shown = RunView(
                run_id, gold, self._lake.paths(run_id, build_number).gold
            )
        self._build = build
