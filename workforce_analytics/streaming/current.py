"""The current employee table between micro-batches: buckets of files with versions.

Employees are dealt into buckets by a hash of their id. A batch of changes rewrites only
the buckets it touches, into files of a new version, and is committed when the list of the
buckets' versions is written. A reader takes the last complete list. A job that stops before
that leaves the table as it was; when the batch comes again, it starts from the version before
it and writes the same files. Files of older versions stay, so a reader is never
disturbed; clear them as your store's policy says.

Each row keeps when and by which change it was last written, also for deleted employees, so
that late and repeated changes lose against newer ones.

Totals per department are carried along: the old records of the changed employees are
subtracted and the new ones added, so their cost follows the batch and not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import EXACT_BELOW, exact, mean_r2, rounded_mean
from ..operators.changefeed import CURRENT_COLUMNS, PAYLOAD, feed_winners
from ..sources.tables import EMPLOYEE_UPDATES_SCHEMA
from ..storage import committed_versions

EMPLOYEES_PER_BUCKET = 250_000
LEAST_BUCKETS = 16
_CHANGE = ["changed_at", "ingested_at", "update_id", "op", *PAYLOAD]
_ROWS = T.StructType([
    T.StructField("employee_id", T.LongType()), *[EMPLOYEE_UPDATES_SCHEMA[c] for c in _CHANGE],
])
_SUMS = ["employees", "salaries", "salary", "labelled", "attrition", "large"]


def _present() -> F.Column:
    """Rows of employees who have not been deleted."""
    return ~F.col("op").eqNullSafe("delete")


def _sums(rows: DataFrame, sign: int) -> DataFrame:
    """What the records add to their departments' totals."""
    return rows.filter(_present()).groupBy("department").agg(*[
        (F.coalesce(value, F.lit(0)) * sign).cast(kind).alias(name) for name, value, kind in (
            ("employees", F.count(F.lit(1)), "long"), ("salaries", F.count("salary"), "long"),
            ("salary", F.sum(exact(F.col("salary"))), "decimal(38,10)"),
            ("labelled", F.count("attrition"), "long"), ("attrition", F.sum("attrition"), "long"),
            ("large", F.count_if(~(F.abs("salary") < EXACT_BELOW)), "long"),
        )
    ])


def department_snapshot(current: DataFrame) -> DataFrame:
    """Headcount, rounded mean salary and attrition per department of a whole table."""
    return current.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        mean_r2(F.col("salary")).alias("avg_salary"),
        F.sum("attrition").cast("long").alias("total_attrition"),
    )


class CurrentTable:
    """The current employee table in the folder ``path``, created from ``employees`` if missing."""

    def __init__(self, spark: SparkSession, path: str, employees: DataFrame | None = None):
        self.spark, self.path = spark, path
        if not self._versions():
            if employees is None:
                raise ValueError(f"there is no current table in {path}")
            self._create(employees)

    def _versions(self) -> list[int]:
        return committed_versions(self.spark, f"{self.path}/versions", "version")

    def _create(self, employees: DataFrame) -> None:
        distinct = employees.select("employee_id", *PAYLOAD).distinct()
        buckets = max(LEAST_BUCKETS, -(-distinct.count() // EMPLOYEES_PER_BUCKET))
        untouched = distinct.select(*[
            F.col(f.name) if f.name in distinct.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in _ROWS
        ])
        # The number of buckets is fixed now. Batches are numbered from 0.
        self._write(untouched, -1, buckets)
        filled = distinct.select(self._bucket(buckets)).distinct().collect()
        self._commit(-1, dict.fromkeys(range(buckets)) | {r[0]: -1 for r in filled})

    def _bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64("employee_id"), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, version: int, buckets: int) -> None:
        """Write whole buckets as a new version, which nobody reads before it is committed."""
        rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket").write.partitionBy("bucket").mode(
            "overwrite"
        ).parquet(f"{self.path}/data/version={version}")

    def _commit(self, version: int, places: dict[int, int | None]) -> None:
        """Write the list of all buckets' versions."""
        self.spark.createDataFrame(list(places.items()), "bucket int, version int").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/versions/version={version}")

    def _places(self, before: int | None = None) -> tuple[int, dict[int, int | None]]:
        """The last version (before another one) and where it has each bucket."""
        version = max(v for v in self._versions() if before is None or v < before)
        places = self.spark.read.parquet(f"{self.path}/versions/version={version}").collect()
        return version, {r["bucket"]: r["version"] for r in places}

    def _stored(self, places: dict[int, int | None]) -> DataFrame:
        paths = [f"{self.path}/data/version={v}/bucket={b}" for b, v in places.items() if v is not None]
        return self.spark.read.schema(_ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], _ROWS)

    def rows(self) -> DataFrame:
        """The current records, as the batch merge of the whole feed would give them."""
        present = self._stored(self._places()[1]).filter(_present())
        return present.withColumnsRenamed({"changed_at": "last_changed_at", "update_id": "last_update_id"}).select(
            *CURRENT_COLUMNS
        )

    def merge(self, changes: DataFrame, version: int, keep_totals: bool = False) -> None:
        """Apply a batch of changes as ``version``; doing so again has no further effect."""
        before, places = self._places(version)
        winners_path = f"{self.path}/changes/version={version}"
        feed_winners(changes).write.mode("overwrite").parquet(winners_path)
        winners = self.spark.read.parquet(winners_path)
        touched = [r[0] for r in winners.select(self._bucket(len(places))).distinct().collect()]
        stored = self._stored({b: places[b] for b in touched})
        changed = stored.join(winners.select("employee_id"), "employee_id", "left_semi")
        last = changed.filter(F.col("update_id").isNotNull()).select("employee_id", F.struct(*_CHANGE).alias("stored"))
        decided = winners.join(last, "employee_id", "left").select(
            "employee_id", F.greatest("w", "stored").alias("w")
        ).select("employee_id", "w.*")
        kept = stored.join(winners.select("employee_id"), "employee_id", "left_anti")
        if keep_totals:
            differences = _sums(changed, -1).unionByName(_sums(decided, 1))
            self._add_totals(self._totals(before), differences, version)
        if touched:
            self._write(kept.unionByName(decided), version, len(places))
            self._commit(version, places | dict.fromkeys(touched, version))

    def _totals(self, version: int) -> DataFrame:
        """Totals per department as of a version; summed up from the table where none were kept."""
        kept = committed_versions(self.spark, f"{self.path}/totals", "version")
        if version not in kept:
            return _sums(self._stored(self._places(version + 1)[1]), 1)
        return self.spark.read.parquet(f"{self.path}/totals/version={version}")

    def _add_totals(self, totals: DataFrame, differences: DataFrame, version: int) -> None:
        added = totals.unionByName(differences).groupBy("department").agg(*[F.sum(c).alias(c) for c in _SUMS])
        added.withColumn("salary", F.col("salary").cast("decimal(38,10)")).filter("employees > 0").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/totals/version={version}")

    def department_stats(self) -> DataFrame:
        """Headcount, mean salary and attrition per department, from the totals kept."""
        totals = self._totals(self._places()[0])
        if not totals.filter("large > 0").isEmpty():
            # Salaries too large to be summed exactly can't be subtracted again either.
            return department_snapshot(self.rows())
        return totals.select(
            "department", F.col("employees").alias("employee_count"),
            F.when(F.col("salaries") > 0, rounded_mean(F.col("salary"), F.col("salaries"))).alias("avg_salary"),
            F.when(F.col("labelled") > 0, F.col("attrition")).alias("total_attrition"),
        )
