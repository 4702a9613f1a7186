"""Catalog tables over folders that the caller names, and how trips are dealt before they are written there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Trips that one task sorts and writes, about 100 MB of memory.
TASK_ROWS = 500_000
#: Rows that are dealt to more tasks than this are held in memory by the task that reads them.
DIRECT_TASKS = 200


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a table's rows are in, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return described.where("col_name = 'Location'").first()["data_type"]


def _tasks_for(spark: SparkSession, total: int, rows_per_task: int) -> int:
    tasks = max(total // rows_per_task + 1, spark.sparkContext.defaultParallelism)
    return tasks if tasks <= DIRECT_TASKS else max(DIRECT_TASKS, total // (4 * rows_per_task) + 1)


def even_tasks(rows: DataFrame, rows_per_task: int = TASK_ROWS) -> int:
    """How many tasks it takes for each to get about ``rows_per_task`` rows or fewer.

    Very many rows would take more tasks than ``DIRECT_TASKS``. Then each gets up to four times as many rows instead,
    which needs less memory than the tasks that read them would.
    """
    return _tasks_for(rows.sparkSession, rows.count(), rows_per_task)


def in_even_tasks(rows: DataFrame, rows_per_task: int = TASK_ROWS) -> DataFrame:
    """Deal rows over as many tasks as ``even_tasks`` says, to be written by ``file_name``.

    A task sorts its rows by file before it writes them. Trips are so small in Parquet that one task may read many
    millions of them, but what it sorts should not grow with the table. The files lie one after another over the tasks,
    so a large file goes to several tasks in a row and its parts can also be read side by side. Only the names are read
    beforehand, to count the rows of each file.
    """
    name = F.coalesce("file_name", F.lit(""))
    counts = sorted((r["name"], r["count"]) for r in rows.groupBy(name.alias("name")).count().collect())
    total = sum(n for _, n in counts)
    tasks = _tasks_for(rows.sparkSession, total, rows_per_task)
    places, before = [], 0
    for file, n in counts:
        places += [F.lit(file), F.array(F.lit(before * tasks / total), F.lit(n * tasks / total))]
        before += n
    if not places:
        return rows
    place = F.element_at(F.create_map(*places), name)
    within = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / (1 << 30)
    return rows.repartitionById(tasks, F.least((place[0] + place[1] * within).cast("int"), F.lit(tasks - 1)))
