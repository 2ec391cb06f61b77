"""Seeded generators: stated distributions, and values independent of partitioning."""

from pyspark.sql import functions as F

from workforce_analytics.operators import profile as prof
from workforce_analytics.operators import reports as rep
from workforce_analytics.sources import generate as gen


def test_generated_tables_follow_their_distributions(spark):
    emp = gen.generate_employees(spark, 20000, seed=7)
    dem = gen.generate_demographics(spark, 20000, seed=7)
    e = emp.agg(F.min("salary"), F.max("salary"), F.avg("attrition"), F.min("tenure"),
                F.max("tenure"), F.count_distinct("employee_id")).first()
    assert 50000 <= e[0] and e[1] < 150000 and 1 <= e[3] and e[4] < 15
    assert abs(e[2] - 0.3) < 0.02 and e[5] == 20000
    d = dem.agg(F.avg("age"), F.stddev("age"), F.avg((F.col("age") < 18).cast("int")),
                F.avg((F.col("gender") == "Other").cast("int"))).first()
    assert abs(d[0] - 34.5) < 0.5 and abs(d[1] - 10) < 0.5
    assert 0.03 < d[2] < 0.07 and abs(d[3] - 0.04) < 0.01
    stats = rep.department_stats(prof.employee_profile(emp, dem)).collect()
    assert sum(r["employee_count"] for r in stats) == 20000


def test_generation_does_not_depend_on_partitions(spark):
    a = gen.generate_demographics(spark, 500, seed=3)
    b = gen.generate_demographics(spark, 500, seed=3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
