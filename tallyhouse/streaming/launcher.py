"""Helpers for resolving job dependencies and launching groups of jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.session import create_empty_df
from tallyhouse.streaming.job import Job


def group_into_stages(jobs: Iterable[Job]) -> list[list[Job]]:
    """Topologically sort the jobs and their transitive dependencies into stages.

    Each job appears once and depends only on jobs in earlier stages.
    """
    by_name = {job.name: job for job in jobs}
    stages: dict[int, dict[str, Job]] = {}

    def assign_stage(job: Job) -> int:
        depth = 1 + max(
            (
                assign_stage(by_name.get(dep.name) or dep(job.warehouse))
                for dep in job.needs
            ),
            default=0,
        )
        stages.setdefault(depth, {})[job.name] = job
        return depth

    for job in by_name.values():
        assign_stage(job)
    return [list(stages[depth].values()) for depth in sorted(stages)]


def with_dependencies(jobs: Iterable[Job]) -> list[Job]:
    """Return the jobs and their transitive dependencies, upstream first."""
    return [job for stage in group_into_stages(jobs) for job in stage]


def launch(
    jobs: Iterable[Job], until_caught_up: bool = False
) -> dict[str, StreamingQuery]:
    """Start the jobs that are not already running, and return the new queries by job name."""
    return {
        job.name: job.start(until_caught_up) for job in jobs if not job.is_running()
    }


def catch_up(jobs: Iterable[Job]) -> None:
    """Run the jobs and their dependencies over all available input, concurrently within each stage."""
    for stage in group_into_stages(jobs):
        queries = launch(stage, until_caught_up=True)
        try:
            for job in stage:
                if job.name in queries:
                    job.await_caught_up(queries[job.name])
        finally:
            stop(queries.values())


def stop(queries: Iterable[StreamingQuery]) -> None:
    """Stop the queries. Checkpoints are retained, so each job can be resumed."""
    for query in queries:
        query.stop()


def count_output_rows(jobs: Sequence[Job]) -> DataFrame:
    """Return the row count of each of the jobs' output tables."""
    count_dfs = (
        df.select(
            F.lit(job.name).alias("job"),
            F.lit(name).alias("sink_table"),
            F.count("*").alias("row_count"),
        )
        for job in jobs
        for name, df in job.outputs().items()
    )
    return union_all(
        [
            create_empty_df(
                jobs[0].spark, "job string, sink_table string, row_count bigint"
            ),
            *count_dfs,
        ]
    )
