"""Physical plans: filters and column pruning reach the scan, no Python or Cartesian
product in batch jobs, and top-k keeps only k rows per item before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from corec.operators.approx import frequent_pairs
from corec.plans import csv_lines, model
from corec.plans.holdout import evaluate
from corec.plans.model import fit, liked_items
from corec.sources.tables import read_reviews


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plan(spark, data_root):
    df = model.top3_coliked_titles(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(user_id), In(score, [4.0,5.0])]" in formatted
    assert "ReadSchema: struct<title:string,user_id:string,score:string>" in formatted


def test_line_parsing_runs_in_the_scan_stage(spark, data_root):
    df = csv_lines.review_validation_report(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = plan_of(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_main_chains_have_no_cartesian_or_python_nodes(spark, data_root):
    reviews = read_reviews(spark, f"{data_root}/sf0.001")
    memberships = liked_items(reviews).select(F.col("user_id").alias("basket"), "item")
    for df in (fit(reviews), evaluate(reviews), frequent_pairs(memberships)):
        df.collect()
        plan = plan_of(df)
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan
