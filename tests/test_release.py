from collections import Counter

from tierflow.plans import release


def test_every_published_combination_has_k_people(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = release.employee_deidentified_release(spark, folder, k=7).collect()
        assert rows and min(Counter(tuple(r)[:4] for r in rows).values()) >= 7


def test_people_published_before_do_not_help_the_rest(spark):
    # Made-up people: two share all traits; of the others, two share all but the decade, and one is left.
    rows = [("IT", "MA", "F", "1980"), ("IT", "MA", "F", "1980"), ("IT", "MA", "F", "1990"), ("HR", "MA", None, "1970"), ("HR", "MA", None, None)]
    df = spark.createDataFrame(rows, "department string, state string, gender string, birth_decade string")
    assert Counter(map(tuple, release.coarsened(df, 2).collect())) == {("IT", "MA", "F", "1980"): 2, ("HR", "MA", None, "*"): 2}
