"""Source selection for jobs that consume page views."""

from pyspark.sql import DataFrame

from tallyhouse.plans.logs.new_visitors import PageViewFacts
from tallyhouse.plans.logs.split import LogSplit, split_page_views, get_sink_table
from tallyhouse.streaming.job import Job

_SOURCE_SETTINGS = ("shared_page_views", "split_page_views")


class _PageViewSourceDescriptor:
    """Resolves a reader's upstream job from its instance settings, or from the defaults when accessed on the class."""

    def __get__(
        self, reader: "PageViewReader | None", reader_type: type["PageViewReader"]
    ) -> tuple[type[Job], ...]:
        source_settings = {} if reader is None else reader._source_settings()
        if "split_page_views" in source_settings:
            return (LogSplit,)
        return (PageViewFacts,) if source_settings or reader_type.uses_new_flag else ()


class PageViewReader(Job):
    """Base class for jobs that read page views from the split log, the fact table or the raw log, as configured.

    The source is fixed when the job first starts.

    Attributes:
        uses_new_flag: Whether the job uses ``is_new``. If so, it cannot read the raw log, where it is uncorrected.
    """

    uses_new_flag = False
    needs = _PageViewSourceDescriptor()

    def lasting_settings(self) -> dict:
        return super().lasting_settings() | self._source_settings()

    def page_views(self, having: tuple[str, ...] = ()) -> DataFrame:
        """Return the page view stream. JSON payloads containing none of the keywords in ``having`` may be skipped."""
        upstream_jobs = self.needs
        if LogSplit in upstream_jobs:
            lines = LogSplit(self.warehouse).fan_out().lines(get_sink_table("page"))
            return split_page_views(self.stream_from(LogSplit, lines), having)
        return (
            self.stream_from(PageViewFacts)
            if upstream_jobs
            else self.streams.page_views(having)
        )

    def _source_settings(self) -> dict[str, bool]:
        settings = self.first_settings() or vars(self.settings)
        return {name: True for name in _SOURCE_SETTINGS if settings.get(name)}
