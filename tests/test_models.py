import random

from pyspark.sql import functions as F

from tierflow.plans import models as M


def planted(spark, n=1200, seed=11):
    """Made-up employees whose leaving and engagement depend on department and rating."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        dept = rng.choice(["Sales", "IT/IS", "Production"])
        rating = rng.randint(1, 5)
        leave_p = (0.6 if dept == "Sales" else 0.05) + (0.3 if rating <= 2 else 0.0)
        left = rng.random() < leave_p
        engagement = min(5, max(1, rating + (1 if dept == "IT/IS" else 0) + rng.choice([-1, 0, 0, 1])))
        rows.append((i, dept, str(rating), "2024-01-01" if left else None, engagement))
    df = spark.createDataFrame(rows, "employee_id int, department_type string, current_employee_rating string, exit_text string, engagement_score int")
    base = {c: F.lit(None).cast("string") for c in M.CATEGORICAL if c != "department"}
    return (
        df.withColumns(base)
        .withColumn("exit_date", F.to_date("exit_text"))
        .withColumn("start_date", F.lit("2020-01-01").cast("date"))
        .withColumn("dob", F.lit("01-01-1980"))
        .withColumn("processing_time", F.lit("2024-06-01 00:00:00").cast("timestamp"))
    )


def test_attrition_model_learns_a_planted_signal(spark):
    feats = M.employee_features(planted(spark))
    fitted = M.fit_attrition(feats)
    assert fitted.held_out_metric > 0.75


def test_engagement_model_beats_the_mean_on_held_out_rows(spark):
    df = planted(spark)
    labeled = M.employee_features(df).join(df.select("employee_id", "engagement_score"), "employee_id")
    fitted = M.fit_engagement(labeled)
    usable = labeled.where(F.col("engagement_score").between(1, 5))
    train, test = usable.randomSplit([0.8, 0.2], 7)
    mean = train.agg(F.avg("engagement_score")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("engagement_score") - F.lit(mean)) ** 2))).first()[0]
    assert fitted.held_out_metric < 0.8 * baseline


def test_scoring_models_learn_from_all_labelled_rows(spark):
    df = planted(spark, n=300)
    labeled = M.employee_features(df).join(df.select("employee_id", "engagement_score"), "employee_id")
    for fit in (M.fit_attrition, M.fit_engagement):
        assert fit(labeled).model.stages[-1].summary.predictions.count() == 300


def test_scores_cover_current_employees_on_real_tables(spark, sf001):
    scored, auc = M.attrition_scores(spark, sf001)
    rows = scored.collect()
    assert rows and all(0.0 <= r.attrition_risk <= 1.0 for r in rows)
    assert len({r.employee_id for r in rows}) == len(rows)
    assert 0.0 <= auc <= 1.0
